"""The stance lexicon and the factor and effect word lists.

A lexicon is small configuration data: it is collected to the driver under a
hard size bound and compiled into literal arrays, so Catalyst folds it into
the plan and every match runs as generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from postlens.functions.bounded import collect_bounded

# Default stance lexicon of the climate-change archive: label -> terms.
DEFAULT_STANCE_TERMS = {
    "Support": ["actiononchange", "actonclimate"],
    "Deny": ["climateskeptic", "climatedenial"],
    "Neutral": ["globalwarming", "climatechange", "environment"],
}

# Order in which stance labels are reported.
STANCE_LABELS = ("Support", "Deny", "Neutral")

MAX_LEXICON_TERMS = 10_000


@dataclass(frozen=True)
class Lexicon:
    """Terms grouped by kind and label, in table order."""

    rows: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)  # (term, label, kind)

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        rows = collect_bounded(lexicon.select("term", "label", "kind"), MAX_LEXICON_TERMS, "lexicon")
        return cls(tuple((r["term"], r["label"], r["kind"]) for r in rows))

    @classmethod
    def default(cls) -> "Lexicon":
        return cls(tuple((t, label, "stance") for label, terms in DEFAULT_STANCE_TERMS.items() for t in terms))

    def terms(self, kind: str = "stance") -> list[str]:
        return [t for t, _, k in self.rows if k == kind]

    def stance_terms(self) -> list[str]:
        return self.terms("stance")

    def stance_labels(self) -> list[str]:
        present = {label for _, label, k in self.rows if k == "stance"}
        ordered = [label for label in STANCE_LABELS if label in present]
        return ordered + sorted(present - set(ordered))

    def terms_of(self, label: str, kind: str = "stance") -> list[str]:
        return [t for t, lab, k in self.rows if lab == label and k == kind]

    def by_label(self, kind: str = "stance") -> dict[str, list[str]]:
        labels = self.stance_labels() if kind == "stance" else sorted({lab for _, lab, k in self.rows if k == kind})
        return {label: self.terms_of(label, kind) for label in labels}

    def kind_of(self, term: str) -> str | None:
        for t, _, k in self.rows:
            if t == term:
                return k
        return None
