"""Synthetic data generators, pure-Python reference implementations and assertions for the corpus tests."""

import random
import re
import string

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "row",
    "id",
    "node",
    "content",
    "document",
    "size",
    "lot",
    "index",
    "block",
    "leader",
    "_salt",
    "a.b",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate random words. Different seeds are unlikely to produce any word in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(num_words)
    )


def replace_words(text, positions, suffix="x"):
    words = text.split(" ")
    for position in positions:
        words[position] += suffix
    return " ".join(words)


def make_template_lines_and_copies(num_lines, num_copies):
    """Return templated lines and near-duplicates of the first `num_copies`, with typos that leave only the template intact."""
    suffixes = [
        generate_random_text(seed, 6).replace(" ", "")[:21] for seed in range(num_lines)
    ]
    suffixes += [
        "".join(char if index % 3 else "0" for index, char in enumerate(suffix))
        for suffix in suffixes[:num_copies]
    ]
    lines = [f"this page was last edited by {suffix}" for suffix in suffixes]
    return "\n".join(lines[:num_lines]), "\n".join(lines[num_lines:])


def make_unrelated_lines_and_copies(num_lines, num_copies):
    """Return lines sharing one word and near-duplicates of the first `num_copies`, with typos that leave only that word intact."""
    fillers = [
        generate_random_text(seed, 12).replace(" ", "")[:48]
        for seed in range(num_lines)
    ]
    typo_positions = {5, 11, 17, 23, 24, 30, 36, 42}
    fillers += [
        "".join(
            "0" if index in typo_positions else char
            for index, char in enumerate(filler)
        )
        for filler in fillers[:num_copies]
    ]
    lines = [f"{filler[:24]} because {filler[24:]}" for filler in fillers]
    return "\n".join(lines[:num_lines]), "\n".join(lines[num_lines:])


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS), "map(1, 2) AS tags"
    )


def assert_clashing_columns_survive(rows):
    assert all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def assert_no_python_udfs(plans):
    assert plans and not any(re.search("Python|Pandas|Arrow", plan) for plan in plans)
