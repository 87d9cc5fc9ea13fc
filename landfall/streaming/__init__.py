"""Structured Streaming jobs that process all available files and then stop.

The jobs do not use watermarks, because duplicates and corrections can arrive arbitrarily late and
must still be handled. They also avoid streaming ``dropDuplicates``, which would keep every row in
a state store and shuffle all copies of a row to one task. Instead, each batch is pre-aggregated on
the map side and then compared with the stored data.
"""
