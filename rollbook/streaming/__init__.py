"""Results that are updated incrementally as loads arrive.

Each is a `Ledger`: a class that processes micro-batches and persists its state in tables, so late
data is never dropped and the state can be queried like any other table. `follow` connects a ledger
to any streaming DataFrame, and `catch_up` connects it to one of the source tables.
"""

from rollbook.streaming.runner import Ledger, catch_up, follow

__all__ = ["Ledger", "catch_up", "follow"]
