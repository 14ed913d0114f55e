"""shardmerge: consolidate game-server databases that share one schema.

Each server's tables are stacked in Parquet with a leading ``shard_id``
column. A merge plan says which server merges into which; a per-table policy
says whether a table is appended, kept, reset or combined; DataFrame
operators drop blank, bot and orphaned rows, move colliding ids, suffix
duplicate names, fold running prize pools and create rename notices. Inputs
are never modified, and merged databases are published only after their row
counts and keys have been checked.
"""

__version__ = "0.1.0"
