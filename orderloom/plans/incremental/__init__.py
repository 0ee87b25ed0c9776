"""Incrementally merge change feeds into the stored tables.

Every merge is idempotent: retrying after a failure or replaying a feed never drops or duplicates rows. Versions are
ordered within a single feed, so a feed must retain a change for as long as an older one can still arrive after it.
"""
