"""Tests for the shelfcover library."""
