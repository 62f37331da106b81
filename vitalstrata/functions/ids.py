"""Deterministic ids for readings that arrive without one, so that reloading them is idempotent."""

# Field separator and null placeholder for the hash input. Changing either invalidates stored ids.
_SEPARATOR = "|"
_NULL_PLACEHOLDER = "None"


def content_hash(*fields: str) -> str:
    """Return the lowercase SHA-1 hex digest of the pipe-delimited string fields."""
    return f"sha1(array_join(array({', '.join(fields)}), '{_SEPARATOR}', '{_NULL_PLACEHOLDER}'))"


def name_or_fallback(name: str, fallback: str) -> str:
    """Return the provider-assigned name of a reading, or `fallback` if it is null or empty."""
    return f"IF({name} != '', {name}, {fallback})"
