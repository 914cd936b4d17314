"""linewright: Spark jobs that clean, summarise and rank delimited text lines.

Subpackages and modules:

* :mod:`linewright.functions` - column expressions for splitting, parsing and rendering fields;
* :mod:`linewright.sources` - raw line tables, text readers and writers;
* :mod:`linewright.operators` - reusable DataFrame operators (quality, summary, ordering, text);
* :mod:`linewright.plans` - the traffic, hotel, word and pair jobs built from them, and batch runs;
* :mod:`linewright.streaming` - incremental versions that keep stored tables current;
* :mod:`linewright.jobs` - every job as a function of (spark, data folder);
* ``python -m linewright`` - run one job from the command line.
"""

__version__ = "0.1.0"
