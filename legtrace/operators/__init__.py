"""Pipeline stages as DataFrame transformations."""
