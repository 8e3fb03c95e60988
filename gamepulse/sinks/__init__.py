"""Publishing results: keyed upserts into serving tables and text export."""

from gamepulse.sinks.merge import DuplicateKeyError, duplicate_keys, merge_by_key
from gamepulse.sinks.serving import KeyedTable

__all__ = ["DuplicateKeyError", "KeyedTable", "duplicate_keys", "merge_by_key"]
