"""Generic ``DataFrame -> DataFrame`` transformations with no weather- or hotel-specific logic."""
