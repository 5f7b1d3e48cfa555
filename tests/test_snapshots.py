"""The archive as files: JSON array snapshots, URL collection over files, writing and reading a run."""

import json
import os

from scentlab import schemas
from scentlab.operators import flatten


def competition(arr, dog="Skogens Tuva"):
    # Made-up competition record in the archive's JSON form.
    return {
        "url": f"https://results.example/?page=showres&arr={arr}&sok=0",
        "datum": "2025-02-01", "plats": "Lund", "typ": "TSM", "klass": "NW2",
        "arrangör": "Klubb Å", "anordnare": "Klubb B",
        "resultat": [{"sök": "total", "domare": ["Anna Berg"], "tabell": [
            {"placement": 1, "dog_call_name": "Tuva", "points": 85, "faults": 0, "time": "02:10,40",
             "start_number": 2, "handler": "Bo Ek", "dog_full_name": dog, "dog_breed": "Beagle"}]}],
    }


def test_first_competition(spark):
    rows = [
        ("20250102", "https://results.example/a", "2025-01-02", "Lund", "TSM", "NW1", "", "", []),
        ("20250101", None, "2025-01-03", "Ystad", "TSM", "NW1", "", "", None),
        ("20250101", "https://results.example/c", "2025-01-01", "Malmö", "TEM", "NW2", "", "", [("total", None, None), ("Fordon", None, None)]),
    ]
    first = lambda some: [tuple(r) for r in flatten.preview_first_competition(spark.createDataFrame(some, schemas.RESULT_SNAPSHOT)).collect()]
    assert first(rows) == [("20250101", "https://results.example/c", "2025-01-01", "Malmö", "TEM", "NW2", 2)]
    assert first(rows[:2]) == [("20250101", None, "2025-01-03", "Ystad", "TSM", "NW1", None)]
