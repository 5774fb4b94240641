"""Corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

All operators handle edge cases consistently. Null text is treated as empty. An input column with the
same name as an output column is overwritten, and all other columns pass through. Empty input yields an
empty result with the usual schema. Texts are always processed whole, so task memory scales with the
longest text. Each operator documents how it handles null ids, ties and duplicate rows.
"""

from skerry.operators.arrow_rows import register_pickle_by_value

register_pickle_by_value(__name__)
