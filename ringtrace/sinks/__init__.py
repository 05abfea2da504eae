"""Writers for text files, GEXF files, graph stores and keyed Parquet tables."""
