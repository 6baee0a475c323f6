"""DataFrame -> DataFrame operators: joins, aggregations, ordering, series, word pairs, sketches, upserts."""
