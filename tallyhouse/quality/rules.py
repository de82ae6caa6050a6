"""Declarative data quality rules. See `rules.toml` for the shop's rules and the file format."""

from __future__ import annotations

import tomllib
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from decimal import Decimal
from functools import cache
from importlib.resources import files
from typing import Any

ERROR, WARN = "error", "warn"

# Placeholder for the run date in the bounds of a `between` rule.
AS_OF = "as_of"

# Valid parameter combinations for each rule kind.
_PARAMETERS: dict[str, list[set[str]]] = {
    "not_null": [set()],
    "unique": [set()],
    "between": [{"min", "max"}, {"min"}, {"max"}],
    "in_set": [{"values"}],
    "regex": [{"pattern"}],
    "type_list": [{"types"}],
    "relationships": [{"to", "column"}],
}


@dataclass(frozen=True)
class Rule:
    """A data quality expectation for a single model column."""

    model: str
    column: str
    kind: str
    parameters: Mapping[str, Any] = field(default_factory=dict)
    severity: str = ERROR

    def __post_init__(self):
        qualified_column = f"{self.model}.{self.column}"
        if self.kind not in _PARAMETERS:
            raise ValueError(
                f"{qualified_column}: there is no rule of kind {self.kind!r}"
            )
        if set(self.parameters) not in _PARAMETERS[self.kind]:
            raise ValueError(
                f"{qualified_column}: {self.kind} does not take the parameters {sorted(self.parameters)}"
            )
        if self.severity not in (ERROR, WARN):
            raise ValueError(
                f"{qualified_column}: severity is {ERROR!r} or {WARN!r}, not {self.severity!r}"
            )

    @property
    def name(self) -> str:
        return f"{self.column}_{self.kind}"

    @property
    def target(self) -> str | None:
        """The model referenced by a `relationships` rule."""
        return self.parameters.get("to")


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules from a TOML document, preserving declaration order."""
    rules = []
    for model, columns in tomllib.loads(text, parse_float=Decimal).items():
        for column, declarations in columns.items():
            for declaration in declarations:
                parameters = (
                    {"kind": declaration}
                    if isinstance(declaration, str)
                    else dict(declaration)
                )
                kind = parameters.pop("kind", None)
                severity = parameters.pop("severity", ERROR)
                rules.append(Rule(model, column, kind, parameters, severity))
    return tuple(rules)


@cache
def shop_rules() -> tuple[Rule, ...]:
    """Load the 100 bundled rules for the 14 shop models."""
    return parse_rules(
        files(__package__).joinpath("rules.toml").read_text(encoding="utf-8")
    )


def get_model_rules(model: str, rules: Iterable[Rule]) -> list[Rule]:
    return [rule for rule in rules if rule.model == model]


def downgrade_to_warnings(rules: Iterable[Rule], models: Collection[str]) -> list[Rule]:
    """Return all rules, with severity downgraded to `warn` for those that apply to `models`."""
    return [
        replace(rule, severity=WARN) if rule.model in models else rule for rule in rules
    ]
