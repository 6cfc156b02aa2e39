"""Small test corpora and helpers. All texts, hosts and pages are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.samples import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "  two\t\x0bwords \r\n",
    "no\xa0break\x1cand\x85others are not white space",
    "ÄRGER İ straße 日本語のテキスト 🙂🙂 \x00 ▁marked ▁",
    "<s> special </s> <unk> <0x41>",
    " " * 37 + "indented" + " " * 15,
]


class TextGenerator:
    """Generate random text from a vocabulary large enough to avoid accidental near-duplicates."""

    def __init__(self, seed: int = 0) -> None:
        self.random = random.Random(seed)

    def word(self) -> str:
        return "".join(
            self.random.choices("abcdefghiklmnoprstuvéñ", k=self.random.randint(2, 8))
        )

    def words(self, count: int) -> str:
        return " ".join(self.word() for _ in range(count))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with ``num_edits`` words replaced at random."""
        words = text.split(" ")
        for i in self.random.sample(range(len(words)), num_edits):
            words[i] = self.word()
        return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text, using its index as ``doc_id``."""
    return make_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "site") for doc_id, text in enumerate(texts)],
    )


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted by ``doc_id``."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in sorted_rows]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
