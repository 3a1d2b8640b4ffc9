"""Incremental sync of product data to the CRM, limited to the fields that the sync owns.

The sync updates accounts by id and never creates one, so sending a record is idempotent.
"""
