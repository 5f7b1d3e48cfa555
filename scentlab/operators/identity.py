"""Dog identity: spelling variants of registered names, and names that are one dog.

A name's normal form squashes white space (tabs and no-break spaces
included), trims it and lower-cases it. Two normal names are the same dog
when some rows give them the same (handler, call name) pair; identities are
the connected components of that graph.

Components are found without emitting pairs of names: every name of a (handler,
call name) pair is linked to the pair's least name only, and star contraction
joins the links in about as many rounds as the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlab.functions.text import normal_name
from scentlab.operators.components import connected_components
from scentlab.session import materialize


def dog_name_variants(participants: DataFrame) -> DataFrame:
    """Normal names spelled in at least two distinct raw ways, with the spellings and row count.

    Rows are first reduced to (normal, raw) counts, so the spellings gathered
    per name are its distinct raw forms only.
    """
    spelled = (
        participants.select(normal_name("dog_full_name").alias("norm_name"), F.col("dog_full_name").alias("raw"))
        .filter(F.col("norm_name") != "")
        .groupBy("norm_name", "raw")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spelled.groupBy("norm_name")
        .agg(F.array_sort(F.collect_list("raw")).alias("variants"), F.sum("n").alias("n_rows"))
        .filter(F.size("variants") >= 2)
    )


def name_graph(participants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (non-empty normal names) and edges name -> (handler, call name) pair.

    Raw (name, handler, call name) triples are reduced to distinct ones first,
    then normalised (so the regular expressions run once per distinct triple)
    and written once; nodes and edges both come from that small table.
    """
    raw = participants.select("dog_full_name", "handler", "dog_call_name").distinct()
    triples = materialize(
        raw.select(
            normal_name("dog_full_name").alias("node"),
            normal_name("handler").alias("h"),
            normal_name("dog_call_name").alias("c"),
        )
        .filter(F.col("node") != "")
        .distinct(),
        "identity-names",
    )
    nodes = triples.select("node").distinct()
    edges = (
        triples.filter((F.col("h") != "") & (F.col("c") != ""))
        .select("node", F.struct("h", "c").alias("pair"))
        .distinct()
    )
    return nodes, edges


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): label is the least node of the node's component in the bipartite graph."""
    least = edges.groupBy("pair").agg(F.min("node").alias("least"))
    links = edges.join(least, "pair").filter("node != least").select("node", "least")
    found = connected_components(links, "node", "least")
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def dog_identity_resolution(participants: DataFrame) -> DataFrame:
    """One row per normal name: its identity (least name of its component) and the component size."""
    nodes, edges = name_graph(participants)
    labels = connected_labels(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("norm_name"), F.col("label").alias("component"), "component_size"
    )
