"""The trie of all conversations that begin alike: one node per distinct sequence of first turns.

Turns stand in columns by position, BLOCK to a row, and one ROLLUP over these columns aggregates every prefix
at once.  A longer conversation has further rows, each keyed by the node that its previous block ends in, so
length needs no further passes.

What a subtree saves is counted per conversation: of the conversations that share a node the smallest one
owns its text, so a conversation saves its turns up to the first node it owns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reefscore.llm.arrays import runs
from reefscore.sources.workspace import materialize

BLOCK = 8
#: Most of its first turns that a conversation can take from another one.
BORROWED = 8

_SLOTS = range(1, BLOCK + 1)
_TURNS = ", ".join(f"a{i}, b{i}" for i in _SLOTS)
_ROLLUP = f"block, prior_a, prior_b, ROLLUP({', '.join(f'(a{i}, b{i})' for i in _SLOTS)})"
_LEVEL = f"{BLOCK} - bit_count(grouping_id()) DIV 2"
#: Turns that a group's prefix has; conversations that end earlier make groups with fewer, which are no nodes.
_FILLED = " + ".join(f"CAST(a{i} IS NOT NULL AS INT)" for i in _SLOTS)

NUMBERED = """
SELECT CAST(conv_id AS BIGINT) AS conv, octet_length(coalesce(text, '')) AS bytes,
  xxhash64(coalesce(role, ''), coalesce(text, '')) AS a, xxhash64(1, coalesce(role, ''), coalesce(text, '')) AS b,
  row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, coalesce(role, ''), coalesce(text, '')) AS position
FROM {turns} WHERE conv_id IS NOT NULL
"""

# Every conversation also has a row without a turn, the root, which comes first.
REBRANCHED = f"""
SELECT conv, 1 AS part, position, a, b, bytes FROM {{turns}} WHERE position > crc32(CAST(conv AS STRING)) % {BORROWED + 1}
UNION ALL
SELECT heir AS conv, 0, position, a, b, bytes
FROM {{turns}} LATERAL VIEW explode(sequence(conv - 4, conv + 4)) AS heir
WHERE position <= {BORROWED} AND heir - heir % 5 = conv AND position <= crc32(CAST(heir AS STRING)) % {BORROWED + 1}
UNION ALL
SELECT conv, -1, 0, 0, 0, 0 FROM {{turns}} WHERE position = 1
"""

WHOLE = """
SELECT conv, 1 AS part, position, a, b, bytes FROM {turns}
UNION ALL
SELECT conv, -1, 0, 0, 0, 0 FROM {turns} WHERE position = 1
"""

# A prefix is named by two 64-bit numbers: its turns' hashes, each mixed with its depth, joined by exclusive or.
BLOCKS = f"""
WITH placed AS (
  SELECT *, CAST(row_number() OVER ordered - 1 AS INT) AS depth, first(part) OVER ordered AS first_part
  FROM {{turns}} WINDOW ordered AS (PARTITION BY conv ORDER BY part, position)
),
mixed AS (
  SELECT *, IF(depth = 0, 0, xxhash64(depth, a)) AS mixed_a, IF(depth = 0, 0, xxhash64(depth, b)) AS mixed_b
  FROM placed WHERE first_part = -1
),
named AS (
  SELECT *, bit_xor(mixed_a) OVER so_far AS name_a, bit_xor(mixed_b) OVER so_far AS name_b, max(depth) OVER (PARTITION BY conv) AS length
  FROM mixed WINDOW so_far AS (PARTITION BY conv ORDER BY depth ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT conv, greatest(depth - 1, 0) DIV {BLOCK} AS block, max(length) AS length,
  coalesce(max(IF(depth % {BLOCK} = 1, name_a ^ mixed_a, NULL)), 0) AS prior_a,
  coalesce(max(IF(depth % {BLOCK} = 1, name_b ^ mixed_b, NULL)), 0) AS prior_b,
  max(IF(depth = length, name_a, NULL)) AS end_a, max(IF(depth = length, name_b, NULL)) AS end_b,
  {", ".join(f"max(IF(depth > 0 AND (depth - 1) % {BLOCK} = {i - 1}, {x}, NULL)) AS {x}{i}" for i in _SLOTS for x in "ab")},
  {", ".join(f"coalesce(sum(IF(depth > 0 AND (depth - 1) % {BLOCK} = {i - 1}, bytes, 0)), 0) AS bytes{i}" for i in _SLOTS)}
FROM named GROUP BY conv, greatest(depth - 1, 0) DIV {BLOCK}
"""

NODES = f"""
SELECT * FROM (
  SELECT CAST(block * {BLOCK} + {_LEVEL} AS INT) AS depth, block, {_LEVEL} AS level, {_FILLED} AS filled,
    min(conv) AS conv, max(length) AS longest
  FROM {{blocks}} GROUP BY {_ROLLUP}
) WHERE level = filled AND (level > 0 OR block = 0)
"""

# From which depth on a conversation owns its nodes, and whether its last one is a leaf.
OWNED = "SELECT conv, min(depth) AS owns_from, max(longest = depth) AS leaf FROM {nodes} GROUP BY conv"

SHARES = f"""
WITH shared AS (
  SELECT b.*, IF(b.block = 0 AND o.leaf, 1, 0) AS leaf,
    {", ".join(f"IF(b.block * {BLOCK} + {i} < coalesce(o.owns_from, b.length + 1), bytes{i}, 0) AS saved{i}" for i in _SLOTS)}
  FROM {{blocks}} b LEFT JOIN {{owned}} o ON b.conv = o.conv
)
SELECT *, max(leaf) OVER (PARTITION BY conv) AS is_leaf,
  coalesce(sum({" + ".join(f"saved{i}" for i in _SLOTS)}) OVER (PARTITION BY conv ORDER BY block ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS saved_later
FROM shared
"""


def _name(x: str, upto: str) -> str:
    """SQL for one half of the name of the prefix that a group's turns up to a level make."""
    turns = (f"IF({i} <= {upto}, xxhash64(CAST(block * {BLOCK} + {i} AS INT), {x}{i}), 0)" for i in _SLOTS)
    return f"prior_{x} ^ {' ^ '.join(turns)}"


SUBTREES = f"""
SELECT conv, CAST(block * {BLOCK} + level AS INT) AS depth, n_convs, n_leaves,
  saved_later + {" + ".join(f"IF({i} >= level, saved{i}, 0)" for i in _SLOTS)} AS saved_tokens,
  {_name("a", "level")} AS name_a, {_name("b", "level")} AS name_b,
  {_name("a", "level - 1")} AS parent_a, {_name("b", "level - 1")} AS parent_b
FROM (
  SELECT block, prior_a, prior_b, {_TURNS}, {_LEVEL} AS level, {_FILLED} AS filled, min(conv) AS conv, count(1) AS n_convs,
    sum(is_leaf) AS n_leaves, sum(saved_later) AS saved_later, {", ".join(f"sum(saved{i}) AS saved{i}" for i in _SLOTS)}
  FROM {{shares}} GROUP BY {_ROLLUP}
) WHERE level = filled AND (level > 0 OR block = 0)
"""

TRIE = """
WITH children AS (
  SELECT parent_a, parent_b, depth - 1 AS depth, count(1) AS n_children FROM {nodes} WHERE depth > 0 GROUP BY ALL
)
SELECT n.conv AS conv_id, CAST(n.depth AS BIGINT) AS depth, p.conv AS parent_conv_id, n.n_convs, coalesce(c.n_children, 0) AS n_children,
  n.n_leaves, n.saved_tokens, coalesce(e.ends_sha256, sha2('', 256)) AS ends_sha256
FROM {nodes} n
LEFT JOIN {nodes} p ON p.depth = n.depth - 1 AND p.name_a = n.parent_a AND p.name_b = n.parent_b
LEFT JOIN children c ON c.depth = n.depth AND c.parent_a = n.name_a AND c.parent_b = n.name_b
LEFT JOIN {ends} e ON e.name_a = n.name_a AND e.name_b = n.name_b
"""


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring conversations that end in the same node as one comma-joined text."""
    for batch in batches:
        a, b, conv = (batch.column(c).to_numpy() for c in ("name_a", "name_b", "conv"))
        first = np.union1d(runs(a), runs(b)).astype(np.int64)
        parts = [",".join(map(str, conv[i:j].tolist())) for i, j in zip(first, np.append(first[1:], len(a)))]
        yield pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first]), pa.array(conv[first]), pa.array(parts, pa.string())], names=["name_a", "name_b", "conv", "part"])


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's parts, read one after the other."""
    node, digest, found = None, sha256(), []
    for batch in batches:
        for a, b, part in zip(*(batch.column(c).to_pylist() for c in ("name_a", "name_b", "part"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = (a, b), sha256()
            digest.update(part.encode())
        if len(found) > 10_000:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], names=["name_a", "name_b", "ends_sha256"])
            found = []
    if node:
        found.append((*node, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], names=["name_a", "name_b", "ends_sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """Per node (name_a, name_b) the SHA-256 digest of its ``conv`` ids, ascending and comma-joined.

    A node where a large share of all conversations ends is spread over tasks by range; the last one reads
    their texts in order and holds one at a time.
    """
    order = ["name_a", "name_b", "conv"]
    parts = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_listed, "name_a long, name_b long, conv long, part string")
    return parts.repartition("name_a", "name_b").sortWithinPartitions(*order).mapInArrow(_digested, "name_a long, name_b long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, rebranch: bool = False) -> DataFrame:
    """One row per node of the trie of ``conversations`` (conv_id: integer, turn, role, text).

    A node is a distinct sequence of first turns, each a role and a text; the root has none.  ``conv_id`` is the
    smallest conversation that begins with it, ``parent_conv_id`` that of the node above, ``n_convs`` how many do,
    ``n_children`` and ``n_leaves`` count the nodes right below and the childless ones in its subtree.
    ``saved_tokens`` is how many bytes of text the subtree shares, and ``ends_sha256`` the digest of the
    conversations that end here.

    With ``rebranch`` every conversation first takes over the beginning of the nearest id below it that is
    divisible by five, up to BORROWED turns, which gives a table of unrelated talks common beginnings.

    Turns are ordered by ``turn``, null first, then by role and text, so rows that repeat follow each other and
    count each.  Null roles and texts are empty; rows without a conv_id are left out; other columns are ignored; an
    empty table gives no rows.
    """
    spark = conversations.sparkSession
    turns = spark.sql(NUMBERED, turns=conversations.select("conv_id", "turn", "role", "text"))
    if rebranch:
        turns = materialize(turns, "turns")
    turns = spark.sql(REBRANCHED if rebranch else WHOLE, turns=turns)
    blocks = materialize(spark.sql(BLOCKS, turns=turns), "turn-blocks")
    owned = spark.sql(OWNED, nodes=spark.sql(NODES, blocks=blocks))
    nodes = materialize(spark.sql(SUBTREES, shares=spark.sql(SHARES, blocks=blocks, owned=owned)), "trie-nodes")
    ends = digest_ends(blocks.where("end_a IS NOT NULL").selectExpr("end_a AS name_a", "end_b AS name_b", "conv"))
    return spark.sql(TRIE, nodes=nodes, ends=ends)


def conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """The trie of the ``conversations`` table, rebranched so that its talks share beginnings."""
    return prefix_trie(spark.read.parquet(f"{tables}/conversations.parquet"), rebranch=True)
