"""Exploratory business and text analytics as Spark jobs.

``functions`` contains column expressions, ``operators`` contains table-agnostic DataFrame
transformations, ``sources`` handles I/O, ``plans`` composes these into the analyses for each
domain, and ``streaming`` updates some of those analyses incrementally.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
