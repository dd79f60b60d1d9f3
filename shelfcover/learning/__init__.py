"""Models trained on stock position history: demand, stockout risk and store segmentation."""
