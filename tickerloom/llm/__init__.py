"""Text corpus preprocessing for language model training. The rest of the library does not depend on this package.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Each row is a separate document, even
if its ID is null or duplicated, and null text is treated as empty. Reporting operators return only their own
output columns. Operators that filter or transform documents preserve the input columns, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
