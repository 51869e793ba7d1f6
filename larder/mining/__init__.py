"""Market basket analysis, sketches and models trained on order and catalogue data."""
