"""Generic DataFrame transformations, independent of the hospital domain and storage layer."""
