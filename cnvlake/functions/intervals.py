"""SQL expressions for arithmetic on closed intervals (both ends inclusive)."""

from typing import NamedTuple

# Longer than any human chromosome. Larger positions are clamped to the last bin, so that a corrupt
# coordinate cannot explode into billions of bins. This limit does not affect results.
BINNED_BASES = 2**28


class Span(NamedTuple):
    """A closed interval whose start and end are SQL expressions."""

    start: str
    end: str

    @property
    def length(self) -> str:
        return f"(({self.end}) - ({self.start}) + 1)"


POSITIONS = Span("start_pos", "end_pos")
TRANSCRIPT = Span("transcript_start", "transcript_stop")


def intersection(*spans: Span) -> Span:
    """Return the intersection of all spans. Null bounds are ignored, so check for nulls after an outer join."""
    return Span(
        f"greatest({', '.join(span.start for span in spans)})",
        f"least({', '.join(span.end for span in spans)})",
    )


def overlaps(*spans: Span) -> str:
    """Test whether all spans have at least one base in common."""
    overlap = intersection(*spans)
    return f"{overlap.start} <= {overlap.end}"


def contains(outer: Span, inner: Span) -> str:
    """Test whether `outer` fully contains `inner`."""
    return f"({outer.start} <= {inner.start} AND {inner.end} <= {outer.end})"


def shared_bases(*spans: Span) -> str:
    """Count the bases in the intersection of all spans."""
    return f"greatest({intersection(*spans).length}, 0)"


def overlaps_reciprocally(left: Span, right: Span, min_percent: int) -> str:
    """Test whether the overlap covers at least `min_percent` of each span, using exact integer arithmetic."""
    return f"100 * {intersection(left, right).length} >= {min_percent} * greatest({left.length}, {right.length})"


def percent_of(bases: str, span: Span) -> str:
    """Return `bases` as a percentage of the span length: an exact decimal, rounded half up to two places."""
    return f"(CAST((20000 * {bases} + {span.length}) DIV (2 * {span.length}) AS DECIMAL(5)) * 0.01)"


def bin_index(position: str, width: int | str) -> str:
    """Return the index of the fixed-width bin containing a position."""
    return f"(least(greatest({position}, 0), {BINNED_BASES}) DIV {width})"


def explode_bins(span: Span, width: int | str) -> str:
    """Explode a span into one row per bin it overlaps."""
    return f"explode(sequence({bin_index(span.start, width)}, {bin_index(span.end, width)}))"
