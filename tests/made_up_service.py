"""A fake point-of-sale service with one store that sells two units of one item every day."""

import json


def get_store_list():
    return json.dumps([{"storeCode": "s1", "storeName": "North"}])


def get_page(store_code, day, cursor):
    if day.year < 2025:
        return 404, "no such day"
    sale = {"type": "Sales", "quantity": 2, "cost": 3}
    record = {
        "skuCode": 1,
        "itemName": "Peas",
        "closingBalance": 12,
        "activities": [sale],
    }
    return 200, json.dumps({"data": [record]})
