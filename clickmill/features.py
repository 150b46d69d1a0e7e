"""Feature configuration: which slots of a log line are used and how they are encoded.

A click-log token is packed as ``slot * 2**54 + value``. A *single* feature has one value per
sample and a *multi* feature has a list of values. Both value 0 and id 0 mean "missing".
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickmill.sources.literal import literal_table

VALUE_BITS = 54
VALUE_MASK = (1 << VALUE_BITS) - 1
N_SLOTS = 1 << (63 - VALUE_BITS)

SINGLE = "single"
MULTI = "multi"
KINDS = (SINGLE, MULTI)

TRAIN = "train"
VALID = "valid"
SPLITS = (TRAIN, VALID)


@dataclass(frozen=True)
class Feature:
    """Configuration for one feature slot. Value lists are padded to ``maxlen``."""

    slot: int
    kind: str
    maxlen: int = 1
    in_model: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.slot < N_SLOTS:
            raise ValueError(f"slot {self.slot} is outside 0..{N_SLOTS - 1}")
        if self.kind not in KINDS:
            raise ValueError(
                f"kind of slot {self.slot} must be one of {KINDS}, not {self.kind!r}"
            )
        if self.maxlen < 1:
            raise ValueError(f"maxlen of slot {self.slot} must be positive")

    @property
    def name(self) -> str:
        return f"f{self.slot}"


class FeatureSpec:
    """An ordered set of at most 512 features, sorted by kind (single-valued first), then by slot."""

    def __init__(self, features: Iterable[Feature]) -> None:
        self.features = tuple(
            sorted(features, key=lambda feature: (feature.kind == MULTI, feature.slot))
        )
        if len(set(self.slots)) != len(self.features):
            raise ValueError("a slot is configured twice")

    @classmethod
    def of(
        cls,
        single: Iterable[int] = (),
        multi: Mapping[int, int] | None = None,
        not_in_model: Iterable[int] = (),
    ) -> FeatureSpec:
        """Build a spec from single-valued slots and a mapping of multi-valued slots to padded lengths."""
        excluded = set(not_in_model)
        singles = [Feature(slot, SINGLE, 1, slot not in excluded) for slot in single]
        multis = [
            Feature(slot, MULTI, maxlen, slot not in excluded)
            for slot, maxlen in (multi or {}).items()
        ]
        return cls(singles + multis)

    @classmethod
    def from_table(cls, df: DataFrame) -> FeatureSpec:
        """Read a spec from a DataFrame with the columns ``slot``, ``kind``, ``maxlen`` and ``in_model``."""
        return cls(
            Feature(*row)
            for row in df.select("slot", "kind", "maxlen", "in_model").collect()
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(f.name, f.slot, f.kind, f.maxlen, f.in_model) for f in self]
        return literal_table(
            spark,
            rows,
            "feature string, slot int, kind string, maxlen int, in_model boolean",
        )

    def __iter__(self) -> Iterator[Feature]:
        return iter(self.features)

    def __len__(self) -> int:
        return len(self.features)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, FeatureSpec) and self.features == other.features

    def __hash__(self) -> int:
        return hash(self.features)

    def of_kind(self, kind: str) -> FeatureSpec:
        return FeatureSpec(feature for feature in self if feature.kind == kind)

    @property
    def singles(self) -> FeatureSpec:
        return self.of_kind(SINGLE)

    @property
    def multis(self) -> FeatureSpec:
        return self.of_kind(MULTI)

    @property
    def in_model(self) -> FeatureSpec:
        """The features used by the click models."""
        return FeatureSpec(feature for feature in self if feature.in_model)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self]

    @property
    def slots(self) -> list[int]:
        return [feature.slot for feature in self]

    @property
    def missing_tokens(self) -> list[int]:
        """The missing-value token (value 0) for each feature."""
        return [slot << VALUE_BITS for slot in self.slots]

    @property
    def field_of_slot(self) -> list[int]:
        """Lookup table from each of the 512 slots to its field index in this spec, or -1 if not configured."""
        slot_to_field = {slot: field for field, slot in enumerate(self.slots)}
        return [slot_to_field.get(slot, -1) for slot in range(N_SLOTS)]

    @property
    def record_types(self) -> dict[str, str]:
        """The TFRecord schema of an encoded sample: the label, then the features in slot order."""
        by_slot = sorted(self, key=lambda feature: feature.slot)
        return {"label": "int64"} | {
            f.name: "int64" if f.kind == SINGLE else "int64List" for f in by_slot
        }


# Standard click-log layout: single-valued slots, multi-valued slots with their padded lengths,
# and the two slots excluded from the models.
STANDARD_SPEC = FeatureSpec.of(
    single=[
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        11,
        12,
        13,
        14,
        15,
        58,
        59,
        60,
        61,
        62,
        64,
        68,
        69,
        77,
        81,
        82,
        83,
        84,
        85,
        86,
        87,
        90,
        92,
        98,
        100,
        101,
        102,
        103,
        104,
        151,
        152,
        160,
        161,
        162,
        163,
        164,
        166,
        167,
        251,
    ],
    multi={
        51: 10,
        52: 5,
        53: 5,
        54: 5,
        55: 5,
        56: 30,
        57: 60,
        63: 30,
        65: 3,
        66: 5,
        67: 10,
        71: 1,
        72: 2,
        73: 2,
        74: 2,
        75: 5,
        76: 5,
        88: 5,
        89: 5,
        91: 5,
        93: 5,
        94: 5,
        95: 5,
        96: 5,
        97: 5,
        99: 5,
        153: 5,
        154: 5,
        155: 5,
        156: 5,
        157: 5,
        158: 5,
        159: 3,
        165: 2,
    },
    not_in_model=[7, 9],
)
