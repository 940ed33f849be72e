"""Schema for ship manifests, with one unquoted CSV line per passenger."""

KEY = "passenger_id"

# Manifest field names and types, in file order.
FIELD_TYPES = {
    "passenger_id": "string",
    "survived": "bigint",
    "travel_class": "bigint",
    "sex": "string",
    "age": "double",
    "siblings": "bigint",
    "parents": "bigint",
    "ticket": "string",
    "voyage": "string",
    "fare": "double",
    "cabin": "string",
    "port": "string",
}
FIELD_NAMES = tuple(FIELD_TYPES)
