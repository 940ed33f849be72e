"""Small awk scripts used by the external-program jobs, which also serve as examples for custom scripts."""

from pathlib import Path

_PROGRAMS_DIR = Path(__file__).parent

VOYAGE_MAPPER = _PROGRAMS_DIR / "voyage_mapper.awk"
VOYAGE_REDUCER = _PROGRAMS_DIR / "voyage_reducer.awk"
PRICE_RANGE = _PROGRAMS_DIR / "price_range.awk"
