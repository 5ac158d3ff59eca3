"""Jobs that return estimates: sketches, predictions and fault detection."""
