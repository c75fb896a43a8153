"""Text corpus preparation for language-model training: scans, filters, deduplication and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. They all follow the same rules:

- Null text is treated as an empty string, and every text is processed in full.
- Empty input produces an empty result with the usual schema.
- Extra columns never cause conflicts, regardless of their names. Operators that report on
  documents drop them; operators that filter or rewrite documents pass them through.
- Per-document operators return one row per input row. Operators that compare documents treat rows
  with the same id and text as one document, and sort null ids last.

The rest of Touchline does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
