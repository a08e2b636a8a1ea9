"""Brute-force Python reference implementations of the jobs. They share no code with the library."""

import csv
import io
import itertools
import json
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

_NUMBER_PATTERN = re.compile(
    r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?)[fd]?|(nan|[+-]?inf(?:inity)?)",
    re.I,
)
_CONTROL_AND_SPACE = "".join(map(chr, range(0x21)))
SEPARATORS = {"csv": ",", "txt": "\t"}

csv.field_size_limit(2**30)


def number(value):
    if isinstance(value, str):
        match = _NUMBER_PATTERN.fullmatch(value.strip(_CONTROL_AND_SPACE))
        return float(match[1] or match[2]) if match else None
    return float(value) if type(value) in (int, float) else None


def parse_integer(text):
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def is_finite(value):
    return value is not None and math.isfinite(value)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def filter_usable(listings):
    return [
        row
        for row in listings
        if all(is_finite(number(row.get(name))) for name in ("rating", "reviews_count"))
    ]


def points(listings):
    """Return the (review count, rating) pairs of the usable listings."""
    return np.array(
        [
            (number(row["reviews_count"]), number(row["rating"]))
            for row in filter_usable(listings)
        ]
    ).reshape(-1, 2)


def rating_range(listings):
    valid_ratings = [
        rating
        for row in listings
        if is_finite(rating := number(row.get("rating"))) and rating > 0
    ]
    return (min(valid_ratings), max(valid_ratings)) if valid_ratings else (0.0, 5.0)


def fit_ridge(features, labels, penalty=0.01):
    """Return ridge coefficients and intercept, using least squares on a design matrix augmented with penalty rows."""
    coefficients = np.zeros(features.shape[1])
    has_variance = np.ptp(features, axis=0) > 0
    if np.ptp(labels) > 0 and has_variance.any():
        varying_features = features[:, has_variance]
        design_matrix = (
            varying_features - varying_features.mean(axis=0)
        ) / varying_features.std(axis=0)
        penalty_rows = math.sqrt(len(labels) * penalty / labels.std()) * np.eye(
            has_variance.sum()
        )
        targets = np.append(labels - labels.mean(), np.zeros(has_variance.sum()))
        coefficients[has_variance] = np.linalg.lstsq(
            np.vstack([design_matrix, penalty_rows]), targets
        )[0] / varying_features.std(axis=0)
    return coefficients.tolist(), float(
        labels.mean() - features.mean(axis=0) @ coefficients
    )


def line(xy):
    if not len(xy):
        return None, None
    (slope,), intercept = fit_ridge(xy[:, :1], xy[:, 1])
    return slope, intercept


def isotonic(xy):
    """Return the isotonic fit per distinct x by repeatedly pooling the lowest-mean prefix (minimum lower sets)."""
    xs, x_indices = np.unique(xy[:, 0], return_inverse=True)
    sums = np.bincount(x_indices, xy[:, 1])
    counts = np.bincount(x_indices)
    fitted = []
    while len(fitted) < len(xs):
        prefix_means = np.cumsum(sums[len(fitted) :]) / np.cumsum(counts[len(fitted) :])
        fitted += [float(prefix_means.min())] * (int(prefix_means.argmin()) + 1)
    return dict(zip(xs.tolist(), fitted))


def isotonic_rmse(xy):
    if not len(xy):
        return None
    fitted = isotonic(xy)
    return math.sqrt(np.mean([(y - fitted[x]) ** 2 for x, y in xy]))


def itemsets(texts, min_support):
    """Return the frequent word itemsets and their frequencies by enumerating every subset of every basket."""
    counts = Counter()
    for text in texts:
        words = sorted(set(text.split(" ")))
        counts.update(
            itertools.chain(
                *(itertools.combinations(words, size + 1) for size in range(len(words)))
            )
        )
    return {
        items: freq
        for items, freq in counts.items()
        if Fraction(freq, len(texts)) >= Fraction(str(min_support))
    }


def top_pattern(listings):
    names = [row["developer"] for row in listings if row.get("developer")]
    if not names:
        return "Insufficient data for pattern mining"
    counts = Counter(word for name in names for word in set(name.split(" ")))
    top_word = min(counts, key=lambda word: (-counts[word], word))
    is_frequent = counts[top_word] * 100 >= len(names)
    return (
        f"Top Pattern: {top_word} (Freq: {counts[top_word]})"
        if is_frequent
        else "No significant patterns found"
    )


def assign_points(xy, centers, scale=1.0):
    """Return the index of each point's nearest centre and the squared distance to it."""
    distances = (((xy[:, None] - np.array(centers)[None]) / scale) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def cost_after_one_iteration(xy, centers, scale=1.0):
    labels, _ = assign_points(xy, centers, scale)
    return sum(
        (((xy[labels == j] - xy[labels == j].mean(axis=0)) / scale) ** 2).sum()
        for j in set(labels)
    )


def file_type(path):
    match = re.search(r"\.(csv|txt|json)\Z", path.lower())
    return match and match[1]


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_type(values):
    value_types = {type(value) for value in values if value is not None}
    type_mappings = [
        ({int}, "integer"),
        ({int, float}, "double"),
        ({bool}, "boolean"),
        ({list}, "array"),
        ({dict}, "object"),
    ]
    return next(
        (
            name
            for allowed, name in type_mappings
            if value_types and value_types <= allowed
        ),
        "string",
    )


def cell_type(cells):
    non_null_cells = [cell for cell in cells if cell is not None]
    if non_null_cells and all(
        parse_integer(cell) is not None for cell in non_null_cells
    ):
        return "integer"
    return (
        "double"
        if non_null_cells and all(number(cell) is not None for cell in non_null_cells)
        else "string"
    )


@dataclass
class Upload:
    """An uploaded file parsed with the standard library's CSV and JSON parsers."""

    upload_id: int
    file_type: str | None
    text: str
    columns: list
    rows: list

    @classmethod
    def read(cls, upload):
        file_format = file_type(upload["file_path"])
        text = upload["file_text"] or ""
        columns, rows = [], []
        if file_format == "json":
            rows = [
                parse_json_object(line) or {}
                for line in re.split(r"\r?\n", text)
                if line.strip(" ")
            ]
            columns = list(dict.fromkeys(key for row in rows for key in row))
        elif file_format:
            reader = csv.reader(
                io.StringIO(text, newline=""), delimiter=SEPARATORS[file_format]
            )
            columns, *records = [
                cells for cells in reader if len(cells) > 1 or "".join(cells).strip(" ")
            ] or [[]]
            rows = [
                {name: cell or None for name, cell in zip(columns, cells)}
                for cells in records
            ]
        return cls(upload["upload_id"], file_format, text, columns, rows)

    @property
    def missing(self):
        present_columns = {name.lower() for name in self.columns}
        return [
            name
            for name in ("developer", "rating", "reviews_count")
            if self.file_type and name not in present_columns
        ]

    @property
    def status(self):
        if not self.file_type:
            return "unsupported_format"
        return (
            "ok"
            if not self.missing
            else "no_developer" if self.missing == ["developer"] else "unloadable"
        )

    @property
    def loads(self):
        return self.status in ("ok", "no_developer")

    @property
    def records(self):
        return (
            [{name.lower(): value for name, value in row.items()} for row in self.rows]
            if self.loads
            else []
        )

    @property
    def types(self):
        infer_type = json_type if self.file_type == "json" else cell_type
        return {
            name: infer_type([row.get(name) for row in self.rows])
            for name in self.columns
        }

    @property
    def data_types(self):
        is_numeric = [dtype in ("integer", "double") for dtype in self.types.values()]
        return (
            "Numeric"
            if all(is_numeric)
            else "Numeric & Text" if any(is_numeric) else "Text"
        )

    @property
    def results(self):
        """Return the file profile, ridge slope and intercept, top pattern and isotonic RMSE."""
        xy = points(self.records)
        profile = (
            self.data_types,
            *rating_range(self.records),
            len(self.rows),
            len(self.columns) + 2,
        )
        return (
            len(self.text.encode()) / 1048576,
            *profile,
            *line(xy),
            top_pattern(self.records),
            isotonic_rmse(xy),
        )
