"""Subword segmentation in Spark SQL: join substrings to the piece table, then find the best path with Viterbi.

For a unigram model, a path's cost is the sum of its piece costs. BPE costs are not additive, but BPE is still a
shortest-path problem. Repeatedly applying the best-ranked merge yields the segmentation whose sorted list of merges
is lexicographically smallest. Adding the same merges to two lists preserves their order, so the Viterbi recurrence
holds with these lists as costs and produces the same ids as the merge loop.

Each edge or path is encoded as a flat array of keys, cost first and then tokens, so the smaller array is the better
path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from strongroom.llm.lattice_nodes import lattice_nodes
from strongroom.llm.piece_model import ID_BITS, START_SHIFT, TOKEN_FLAG, PieceModel

# The accumulator holds the best path so far to the current end node and the best paths to all earlier nodes. A
# single-step edge initializes the path to a new end node, and the longer edges that follow replace it if cheaper.
_VITERBI_SQL = """
aggregate(edges, named_struct('best', {empty}, 'earlier', cast(array() AS array<array<bigint>>)),
    (known, edge) -> IF(edge.steps = 1,
        named_struct('best', {opened}, 'earlier', array_append(known.earlier, known.best)),
        named_struct('best', least(known.best, {contender}), 'earlier', known.earlier)),
    known -> known.best)
"""


def segment_words(
    words: DataFrame, model: PieceModel, num_partitions: int
) -> DataFrame:
    """Return the token ``ids`` of each distinct ``word``. Repartitions by word first to avoid shuffling the edges."""
    nodes = words.withColumn("nodes", lattice_nodes(col("word"), model)).repartition(
        num_partitions, "word"
    )
    edge = struct("end", "steps", "start", "keys")
    lattices = (
        _build_edges(nodes, model)
        .groupBy(*words.columns)
        .agg(sort_array(collect_list(edge)).alias("edges"))
    )
    tokens = F.filter(_best_path(model), lambda key: key >= TOKEN_FLAG)
    ids = transform(tokens, lambda token: (token % (1 << ID_BITS)).cast("int"))
    return lattices.select(*words.columns, ids.alias("ids"))


def _build_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Build lattice edges for in-vocabulary substrings between nodes, and for unknown characters (byte fallback).

    An edge spans ``steps`` nodes and ends at node index ``end``. Its ``start`` is a character offset.
    """
    pieces = words.sparkSession.createDataFrame(model.piece_table())
    nodes = col("nodes")
    end = col("end")
    start = col("start")
    return (
        words.withColumn("end", explode(sequence(lit(1), size(nodes) - 1)))
        .withColumn(
            "steps", explode(sequence(lit(1), least(end, lit(model.longest_piece))))
        )
        .withColumn("start", nodes[end - col("steps")].cast("int"))
        .withColumn("piece", substring("word", start + 1, nodes[end] - start))
        .join(broadcast(pieces), "piece", "left")
        .where(col("keys").isNotNull() | (col("steps") == 1))
    )


def _best_path(model: PieceModel) -> Column:
    """Build the Viterbi expression over a ``word``'s ``edges``, which must be sorted by ``end`` and ``steps``."""
    byte_tokens = f"""transform(regexp_extract_all(hex(substring(word, edge.start + 1, 1)), '..', 0), (byte, place) ->
        {TOKEN_FLAG + model.first_byte_id} + shiftleft(place, {ID_BITS}) + int(conv(byte, 16, 10)))"""
    offset = f"shiftleft(bigint(edge.start), {START_SHIFT})"
    prefix_path = "known.earlier[edge.end - edge.steps]"

    def add_offset(keys: str) -> str:
        return f"transform({keys}, key -> key + {offset})"

    def extend_bpe(path: str, keys: str) -> str:
        # Inside a lambda, Spark flattens two arrays much faster than it concatenates them.
        return f"sort_array(flatten(array({path}, {add_offset(keys)})))"

    def extend_unigram(path: str, keys: str) -> str:
        tokens = add_offset(f"slice({keys}, 2, size({keys}))")
        return f"concat(array({path}[0] + {keys}[0]), slice({path}, 2, size({path})), {tokens})"

    if model.is_bpe:
        empty = "cast(array() AS array<bigint>)"
        extend = extend_bpe
        fallback = byte_tokens
    else:
        empty = "array(0L)"
        extend = extend_unigram
        fallback = f"array_prepend({byte_tokens}, {model.unknown_cost}L)"
    single_step_path = extend("known.best", f"coalesce(edge.keys, {fallback})")
    return expr(
        _VITERBI_SQL.format(
            empty=empty,
            opened=single_step_path,
            contender=extend(prefix_path, "edge.keys"),
        )
    )
