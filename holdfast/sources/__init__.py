"""Read raw tables, and store and publish the tables derived from them."""
