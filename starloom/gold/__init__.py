"""The star schema: an order-line fact table and six dimensions."""
