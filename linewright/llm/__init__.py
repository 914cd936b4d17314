"""Preparing a text corpus for language-model training.

Operators over document and web-page tables: archives, license notices, exact
and near duplicates, benchmark leaks, shards, quality, language, URL rules and
source mixing.  ``corpus_pipeline.py`` at the top of the repository chains five
of them.  Every operator takes DataFrames and column names; :mod:`jobs` applies
them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
