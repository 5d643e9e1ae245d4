"""Table-agnostic operators that take and return DataFrames.

- Validation: ``checks`` runs suites using ``conditions`` and ``counting``. ``flags`` applies rules at row level, and
  ``domains`` reports invalid values. ``scoring``, ``records`` and ``timeline`` process the results.
- Cleaning: ``repair``, ``conform``, ``duplicates`` and ``references``; ``defects`` injects bad data for testing.
- Profiling: ``profile``, ``outliers``, ``drift``, ``arrivals``, ``sketches``, ``fingerprint`` and ``differences``.
- Learning from data: ``models`` and ``inference``.
- Skew-resistant primitives: ``joins``, ``ordering``, ``quantiles``, ``components`` and ``stacking``.
"""
