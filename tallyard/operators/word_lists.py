"""User-supplied word lists for the text operators. The library does not bundle any."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tallyard.functions.names import column
from tallyard.operators.filters import drop_nulls


@dataclass(frozen=True)
class WordLists:
    """Word lists backed by a table of ``list_name``, ``word``, ``replacement`` and ``weight``.

    Words must be lowercase and unique within each list. Entries with a null in a column their list
    requires are ignored. The optional ``phrases`` table has ``list_name``, ``phrase`` and ``weight``.
    """

    table: DataFrame
    stop_list: str = "stop_basic"
    phrases: DataFrame | None = None

    def _phrases(self, list_name: str) -> DataFrame:
        phrases_df = self.table.limit(0) if self.phrases is None else self.phrases
        return WordLists(phrases_df.withColumnRenamed("phrase", "word"))._entries(
            list_name, "weight"
        )

    def _entries(self, list_name: str, *value_cols: str) -> DataFrame:
        entries = self.table.where(column("list_name") == list_name)
        return drop_nulls(entries, *value_cols).selectExpr("word", *value_cols)

    @cached_property
    def stop_words(self) -> DataFrame:
        """Stop words from the list named by ``stop_list``."""
        return self._entries(self.stop_list)

    @cached_property
    def contractions(self) -> DataFrame:
        """Contractions, with their expanded form as ``replacement``."""
        return self._entries("contraction", "replacement")

    @cached_property
    def lemmas(self) -> DataFrame:
        """Inflected forms, with their lemma as ``replacement``."""
        return self._entries("lemma", "replacement")

    @cached_property
    def polarity(self) -> DataFrame:
        """Word scores for mean-polarity sentiment."""
        return self._entries("polarity", "weight")

    @cached_property
    def valence(self) -> DataFrame:
        """Word scores for rule-based sentiment."""
        return self._entries("valence", "weight")

    @cached_property
    def boosters(self) -> DataFrame:
        """Words that intensify (positive weight) or dampen (negative weight) the following words."""
        return self._entries("booster", "weight")

    @cached_property
    def negators(self) -> DataFrame:
        """Words that invert the sentiment of the following words."""
        return self._entries("negator")

    @cached_property
    def idioms(self) -> DataFrame:
        """Phrases whose weight overrides the valences of their individual words."""
        return self._phrases("idiom")

    @cached_property
    def hedges(self) -> DataFrame:
        """Phrases that act as boosters."""
        return self._phrases("hedge")

    @cached_property
    def emoticons(self) -> DataFrame:
        """Emoticons with a valence, matched only as standalone tokens."""
        return self._phrases("emoticon")
