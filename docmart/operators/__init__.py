"""Generic DataFrame transformations that are independent of the shop's table schemas."""
