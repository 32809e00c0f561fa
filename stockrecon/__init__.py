"""Inventory reconciliation between an ERP and a warehouse management system, on Spark."""
