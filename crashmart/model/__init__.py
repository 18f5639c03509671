"""The data model: raw records, code catalogs and the tables of the star schema."""
