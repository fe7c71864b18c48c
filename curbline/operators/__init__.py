"""Table operators: DataFrame transformations that compose with ``df.transform``."""
