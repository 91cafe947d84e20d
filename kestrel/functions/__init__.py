"""Column-level helpers: parsing raw text, reading JSON, rendering reports."""
