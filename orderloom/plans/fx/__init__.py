"""Exchange rate gap and error detection, impact analysis, and as-of conversion to fill the gaps.

Windows partitioned by currency run over rates or days, so partition size scales with the date range. They never run
over orders.
"""
