"""Golden samples: two deliveries of motor policies and the messages that each row must get."""

import json

#: (policy_number, driver_age, plate_number, messages under the standard rules).
FIRST_SAMPLE = [
    ("12345", 45, "", ["plate_number is empty", "plate_number not match ^[A-Z0-9-]+$"]),
    ("67890", None, "ABC-123", ["driver_age is missing"]),
    ("54321", 30, "XYZ-789", []),
    ("99999", 17, "BAD#PLT", ["driver_age not in [18,100]", "plate_number not match ^[A-Z0-9-]+$"]),
    ("88888", 25, " abc-123 ", ["plate_number not match ^[A-Z0-9-]+$"]),
]
SECOND_SAMPLE = [
    ("11111", 18, "NEW-456", []),
    ("22222", 16, "OLD-999", ["driver_age not in [18,100]"]),
    ("33333", 40, "", ["plate_number is empty", "plate_number not match ^[A-Z0-9-]+$"]),
    ("44444", 50, "VALID-12", []),
    ("55555", 28, None, ["plate_number is missing", "plate_number is empty"]),
]


def as_lines(sample) -> list[str]:
    """The sample as JSON Lines; a missing value has no key."""
    names = ("policy_number", "driver_age", "plate_number")
    return [json.dumps({n: v for n, v in zip(names, row) if v is not None}) for row in sample]
