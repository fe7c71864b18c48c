"""Finding and redacting personal data, in built-in functions only. The entry points are in :mod:`.detector`."""
