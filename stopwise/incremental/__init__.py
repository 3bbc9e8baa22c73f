"""Tables that are updated incrementally, batch by batch, instead of being rebuilt."""
