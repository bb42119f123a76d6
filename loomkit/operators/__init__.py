"""DataFrame operators: ordering, grouping, joins and pairs."""

from loomkit.operators.components import connected_components
from loomkit.operators.grouping import keep_where, last_per_key, rows_at_group_max
from loomkit.operators.joins import lookup_join, measure
from loomkit.operators.ordering import stage, top_n_ranked, with_running_sums, with_seq_no
from loomkit.operators.pairs import pairs_within_group

__all__ = [
    "connected_components",
    "keep_where",
    "last_per_key",
    "lookup_join",
    "measure",
    "pairs_within_group",
    "rows_at_group_max",
    "stage",
    "top_n_ranked",
    "with_running_sums",
    "with_seq_no",
]
