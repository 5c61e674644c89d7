"""Data products: stars, history tables and reports, as lazy DataFrame builders."""
