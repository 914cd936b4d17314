"""The jobs, as functions from raw line DataFrames to result DataFrames.

* :mod:`linewright.plans.traffic` - per-phone traffic totals, typed records and rejects;
* :mod:`linewright.plans.loads` - the traffic log loaded by arrival day into a table stored by event day;
* :mod:`linewright.plans.segments` - usage groups of phones, learned once and used for later logs;
* :mod:`linewright.plans.hotels` - hotel line cleaning, validation, city / capacity / province summaries;
* :mod:`linewright.plans.words` - tokens, word counts routed by length, top words, vocabulary estimates;
* :mod:`linewright.plans.pairs` - key/number pair sorting and rejects;
* :mod:`linewright.plans.batch` - runs that write every output of one area.

The ``*_sql`` modules state the expected result of each job as DuckDB SQL; the tests compare the two.
"""
