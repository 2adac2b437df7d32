"""Build fill-in-the-middle (FIM) training examples for left-to-right language models.

Each text is split at two word boundaries, and the middle segment is moved to the end::

    psm:  <P>prefix<S>suffix<M>middle
    spm:  <S>suffix<P>prefix<M>middle

Spark derives the split points and form from a hash of the document id, so results are
deterministic across runs and retries. Arrow kernels then split and concatenate whole batches.
No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.llm.arrays import binary_array, flatten_bytes, list_array
from querytrail.llm.frames import map_texts, text_or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"

_SEGMENT_NAMES = ("prefix", "middle", "suffix")
_SEGMENT_ORDERS = {
    PSM: ("prefix", "suffix", "middle"),
    SPM: ("suffix", "prefix", "middle"),
}
_IS_SPACE = pa.array([byte in b" \t\n\v\f\r" for byte in range(256)])

_EXAMPLE_SCHEMA = pa.schema(
    {
        "n_units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.string(),
    }
)


@dataclass(frozen=True)
class FillInMiddleConfig:
    """The percentage of texts to transform, the percentage of those using SPM, and the sentinels.

    Change ``seed`` to get different split points, for example for another epoch.
    """

    percent: int = 50
    spm_percent: int = 80
    seed: int = 42
    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percentages must lie between 0 and 100")
        tokens = list(self.sentinels.values())
        has_substring = any(left in right for left, right in permutations(tokens, 2))
        has_overlap = any(
            right.startswith(left[start:])
            for left, right in product(tokens, tokens)
            for start in range(1, len(left))
        )
        if has_substring or has_overlap:
            raise ValueError(
                "sentinels must not overlap, or texts could not be restored"
            )

    @property
    def sentinels(self) -> dict[str, str]:
        """The sentinel token that precedes each segment, keyed by segment name."""
        return {name: getattr(self, name) for name in _SEGMENT_NAMES}


def fill_in_middle(
    docs: DataFrame, rules: FillInMiddleConfig = FillInMiddleConfig()
) -> DataFrame:
    """Add the training text as ``output``, along with its ``form``, ``n_units`` and split points.

    A unit is a word with its leading whitespace, or the text's trailing whitespace. Split points
    are reported as ``prefix_chars`` and ``middle_chars``, in code points, and are null for plain
    texts. If the two split points are equal, the middle segment is empty.

    Null texts are treated as empty. Empty texts and texts containing a sentinel stay plain. Rows
    with the same id, or a null id, use the same random draws, so duplicate rows give identical
    results. Empty input gives empty output, and existing columns with the output names are
    overwritten. Texts are never truncated or chunked, so memory use grows with text length.
    """
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{rules.seed}:"), F.col("doc_id").cast("string")), 256
    )
    first_draw, second_draw, fim_draw, spm_draw = (
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    text = text_or_empty()
    is_ineligible = reduce(
        or_, [text.contains(token) for token in rules.sentinels.values()], text == ""
    )
    form = F.when(is_ineligible | (fim_draw % 100 >= rules.percent), PLAIN)
    form = form.when(spm_draw % 100 < rules.spm_percent, SPM).otherwise(PSM)
    return map_texts(
        docs,
        partial(_build_fim_examples, rules=rules),
        _EXAMPLE_SCHEMA,
        form,
        first_draw,
        second_draw,
    )


def restore_text(
    output: Column, form: Column, rules: FillInMiddleConfig = FillInMiddleConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` of ``fill_in_middle``."""
    middle = F.substring_index(output, rules.middle, -1)
    context = F.substring_index(output, rules.middle, 1)

    def extract_segment(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(context, start_token, -1), end_token, 1
        )

    prefix = extract_segment(rules.prefix, rules.suffix)
    suffix = extract_segment(rules.suffix, rules.prefix)
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))


def split_units(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of units without copying the underlying bytes."""
    data, offsets = flatten_bytes(texts)
    is_space = pc.take(_IS_SPACE, pa.array(data))
    is_unit_start = np.ones(len(data) + 1, bool)
    is_unit_start[1:-1] = pc.and_not(is_space[1:], is_space[:-1])
    is_unit_start[offsets] = True
    starts = np.flatnonzero(is_unit_start)
    return list_array(
        binary_array(data, starts).view(pa.string()), np.searchsorted(starts, offsets)
    )


def _build_fim_examples(
    texts: pa.Array, form: pa.Array, *draws: pa.Array, rules: FillInMiddleConfig
) -> dict[str, pa.Array]:
    units = split_units(texts)
    unit_counts = pc.list_value_length(units).cast(pa.int64())
    is_fim = pc.not_equal(form, PLAIN)
    n_boundaries = pc.add(unit_counts, 1).filter(is_fim)
    splits = [_remainder(draw.filter(is_fim), n_boundaries) for draw in draws]
    segments = _pieces(
        units.filter(is_fim), pc.min_element_wise(*splits), pc.max_element_wise(*splits)
    )

    def concat_segments(order: tuple[str, ...]) -> pa.Array:
        parts = [
            part for name in order for part in (rules.sentinels[name], segments[name])
        ]
        return pc.binary_join_element_wise(*parts, "")

    def count_chars(name: str) -> pa.Array:
        lengths = pc.utf8_length(segments[name]).cast(pa.int64())
        return pc.replace_with_mask(pa.nulls(len(texts), pa.int64()), is_fim, lengths)

    is_spm = pc.equal(form.filter(is_fim), SPM)
    outputs = pc.if_else(
        is_spm,
        concat_segments(_SEGMENT_ORDERS[SPM]),
        concat_segments(_SEGMENT_ORDERS[PSM]),
    )
    return {
        "n_units": unit_counts,
        "form": form,
        "prefix_chars": count_chars("prefix"),
        "middle_chars": count_chars("middle"),
        "output": pc.replace_with_mask(
            texts.cast(pa.binary()).view(pa.string()), is_fim, outputs
        ),
    }


def _pieces(units: pa.ListArray, low: pa.Array, high: pa.Array) -> dict[str, pa.Array]:
    """Split each text's units at ``low`` and ``high`` into prefix, middle and suffix strings."""
    flat_units = pc.list_flatten(units)
    parents = pc.list_parent_indices(units)
    counts = pc.list_value_length(units)
    positions = pc.subtract(
        pa.array(np.arange(len(flat_units))), _sizes_to_offsets(counts).take(parents)
    )
    in_prefix = pc.less(positions, low.take(parents))
    in_suffix = pc.greater_equal(positions, high.take(parents))
    segment_specs = {
        "prefix": (in_prefix, low),
        "middle": (pc.invert(pc.or_(in_prefix, in_suffix)), pc.subtract(high, low)),
        "suffix": (in_suffix, pc.subtract(counts, high)),
    }
    return {
        name: pc.binary_join(
            pa.ListArray.from_arrays(_sizes_to_offsets(sizes), flat_units.filter(mask)),
            "",
        )
        for name, (mask, sizes) in segment_specs.items()
    }


def _sizes_to_offsets(sizes: pa.Array) -> pa.Array:
    return pc.cumulative_sum(
        pa.concat_arrays([pa.array([0], pa.int32()), sizes.cast(pa.int32())])
    )


def _remainder(values: pa.Array, divisors: pa.Array) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisors), divisors))
