"""Brute-force Python and NumPy reference implementations of the library's Spark computations."""

import ast
import math
import re
import warnings
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal

import numpy as np

_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_DATE_PATTERN = re.compile(
    r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?", re.DOTALL
)


def number(cell: str | None) -> float | None:
    if cell is None or not _NUMBER_PATTERN.fullmatch(cell.strip(" ")):
        return None
    return float(cell) if math.isfinite(float(cell)) else None


def parse_integer(cell: str | None) -> int | None:
    if number(cell) is None:
        return None
    value = int(Decimal(cell)) if number(cell) else 0
    return value if -(2**63) <= value < 2**63 else None


def parse_date(cell: str | None) -> date | None:
    match = _DATE_PATTERN.fullmatch((cell or "").strip(" "))
    try:
        return match and date(*(int(part or 1) for part in match.groups()))
    except ValueError:
        return None


def parse_literal(cell: str | None):
    try:
        with warnings.catch_warnings(action="ignore"):
            return ast.literal_eval(cell)
    except (SyntaxError, ValueError, TypeError):
        return None


def _extract_typed_fields(value: dict, fields: Mapping[str, str]) -> dict:
    def matches_type(item, data_type: str) -> bool:
        if data_type == "string":
            return type(item) is str
        return type(item) is int and -(2**63) <= item < 2**63

    return {
        key: value[key] if matches_type(value.get(key), dtype) else None
        for key, dtype in fields.items()
    }


def parse_struct(cell: str | None, fields: Mapping[str, str]) -> dict | None:
    value = parse_literal(cell)
    return _extract_typed_fields(value, fields) if isinstance(value, dict) else None


def parse_struct_list(cell: str | None, fields: Mapping[str, str]) -> list[dict] | None:
    value = parse_literal(cell)
    if isinstance(value, list) and all(isinstance(item, dict) for item in value):
        return [_extract_typed_fields(item, fields) for item in value]
    return None


def tfidf_matrix(texts: Sequence[str | None]) -> np.ndarray:
    term_counts = [
        Counter(re.findall(r"\w\w+", (text or "").lower())) for text in texts
    ]
    vocabulary = {
        term: index for index, term in enumerate(sorted(set().union(*term_counts)))
    }
    tf = np.zeros((len(term_counts), len(vocabulary)))
    for row, counts in zip(tf, term_counts):
        row[[vocabulary[term] for term in counts]] = list(counts.values())
    weights = tf * (np.log((1 + len(term_counts)) / (1 + (tf > 0).sum(axis=0))) + 1)
    return weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(1e-300)


def cross_owner_cosine_matrix(
    texts: Sequence[str | None], owners: Sequence[int]
) -> np.ndarray:
    """Return pairwise TF-IDF cosine similarities, with 0 for pairs that share an owner."""
    matrix = tfidf_matrix(texts)
    owners = np.array(owners)
    return matrix @ matrix.T * (owners[:, None] != owners)


def cosine_rows(
    texts: Sequence[str | None], owners: Sequence[int], stride: int
) -> list[np.ndarray]:
    """Sample rows of :func:`cross_owner_cosine_matrix` for inputs too large for a dense matrix."""
    term_counts = [
        Counter(re.findall(r"\w\w+", (text or "").lower())) for text in texts
    ]
    row_ids = np.repeat(np.arange(len(term_counts)), list(map(len, term_counts)))
    _, term_ids = np.unique(
        [term for counts in term_counts for term in counts], return_inverse=True
    )
    idf = np.log((1 + len(term_counts)) / (1 + np.bincount(term_ids))) + 1
    weights = [count for counts in term_counts for count in counts.values()] * idf[
        term_ids
    ]
    weights /= np.sqrt(np.bincount(row_ids, weights**2))[row_ids]

    def compute_similarities(row_id: int) -> np.ndarray:
        vector = np.bincount(
            term_ids[row_ids == row_id], weights[row_ids == row_id], len(idf)
        )
        dot_products = np.bincount(
            row_ids, weights * vector[term_ids], len(term_counts)
        )
        return dot_products * np.not_equal(owners, owners[row_id])

    return [
        compute_similarities(row_id) for row_id in range(0, len(term_counts), stride)
    ]


def fit_bias_model(train_rows: Sequence[dict]) -> Callable[[dict], float]:
    """Return a predictor of global mean plus regularized user and movie biases, clipped to 1-5."""
    mean = sum(row["rating"] for row in train_rows) / len(train_rows)
    n_by_movie, n_by_user = (
        Counter(row[key] for row in train_rows) for key in ("movie_id", "user_id")
    )
    movie_bias, user_bias = Counter(), Counter()
    for row in train_rows:
        movie_bias[row["movie_id"]] += (row["rating"] - mean) / (
            25 + n_by_movie[row["movie_id"]]
        )
    for row in train_rows:
        residual = row["rating"] - mean - movie_bias[row["movie_id"]]
        user_bias[row["user_id"]] += residual / (10 + n_by_user[row["user_id"]])
    return lambda row: min(
        max(mean + user_bias[row["user_id"]] + movie_bias[row["movie_id"]], 1), 5
    )


def rmse(rows: Sequence[dict], column: str = "estimate") -> float:
    return math.sqrt(
        sum((row["rating"] - row[column]) ** 2 for row in rows) / len(rows)
    )
