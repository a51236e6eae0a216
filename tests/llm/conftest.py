import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table from texts, numbered from 0, with a column that clashes with internal names."""

    def build(texts, sources=None):
        rows = [(k, t, "en", sources[k] if sources else f"s{k % 3}", len(t or ""), k) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS + ", component_id long")

    return build


def classes(pairs, items):
    """Smallest member of each item's component, by brute force."""
    label = {i: i for i in items}
    while True:
        before = dict(label)
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label
