"""Small test tables of edge-case values. All content, including the corrupted text, is synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.sources.tables import SCHEMAS

NO_BREAK_SPACE = "\xa0"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
REPLACEMENT = "\N{REPLACEMENT CHARACTER}"


def to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def gauge_record(
    feed_seq: int,
    day: str | None,
    level: str | None,
    station: str = "S1",
    **fields: object,
) -> dict:
    """Build a raw ``gauge_feed`` record for a daily maximum water level."""
    record = {
        "feed_seq": feed_seq,
        "code_site": "L1",
        "code_station": station,
        "grandeur_hydro_elab": "HIXnJ",
    }
    return record | {"date_obs_elab": day, "resultat_obs_elab": level} | fields


def gauge_row(
    day: date | None, level: float | None, station: str = "S1", **columns: object
) -> dict:
    """Build a ``gauge_history`` row."""
    return {
        "location_code": "L1",
        "station_code": station,
        "record_date": day,
        "water_level_mm": level,
    } | columns


def loan_record(
    feed_seq: int, year: str | None, title: str = "T", **fields: object
) -> dict:
    """Build a raw ``loan_feed`` record."""
    record = {
        "feed_seq": feed_seq,
        "media_type": "films",
        "annee": year,
        "nbre_de_prets": "7",
        "titre": title,
    }
    return record | {"auteur": "Au", "cat_1": "A"} | fields


def loan_row(
    row_id: int, year: int | None, title: str = "T", **columns: object
) -> dict:
    """Build a ``loan_history`` row."""
    return {
        "row_id": row_id,
        "year": year,
        "nb_loans": 7,
        "title": title,
        "author": "Au",
        "media_type": "films",
    } | columns


def generate_edge_case_tables(seed: int, size: int = 160) -> dict[str, list[dict]]:
    """Generate all tables, sampling from small pools of edge-case values so that ties and duplicates are common."""
    rng = random.Random(seed)

    def generate_rows(
        id_column: str | None, pools: Mapping[str, Sequence], n_rows: int = size
    ) -> list[dict]:
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(n_rows)
        ]
        rows += [dict(row) for row in rng.sample(rows, n_rows // 10)]
        ids = rng.sample(range(-5, 10 * len(rows)), len(rows))
        return (
            [row | {id_column: row_id} for row, row_id in zip(rows, ids)]
            if id_column
            else rows
        )

    def generate_texts(
        fragments: Sequence[str], separators: Sequence[str]
    ) -> list[str | None]:
        texts = [
            "".join(
                rng.choice(fragments) + rng.choice(separators) for _ in range(n % 12)
            )
            for n in range(60)
        ]
        return [None, *texts]

    return {
        **_gauge_tables(generate_rows, size),
        **_loan_tables(generate_rows),
        "game_texts": generate_rows("row_id", _text_pools(generate_texts)),
        "lexicon": generate_rows("entry_id", _lexicon_pools(generate_texts)),
        "word_tags": [
            {"form": form, "lemma": lemma, "pos": pos}
            for form, lemma, pos in [
                ("plante", "plante", "NOUN"),
                ("plantes", "plante", "NOUN"),
                ("été", "Été", "PROPN"),
                ("verte", "vert", "ADJ"),
                ("deux", "deux", "NUM"),
                ("où", "o", "PRON"),
            ]
        ],
        "stop_words": [
            {"lang": lang, "word": word}
            for lang, word in [
                ("en", "the"),
                ("en", "the"),
                ("fr", "une"),
                ("fr", "end"),
            ]
        ],
        "embeddings": generate_rows(
            "vec_id",
            {
                "embedding": [
                    None,
                    [],
                    [1.0],
                    [1.0, None],
                    [float("nan"), 0.0],
                    [0.0, 1.0],
                    [2.0, 1.5],
                    [9.0, -3.0],
                ],
                "label": [None, 1, 2],
            },
        ),
        "documents": generate_rows(
            "doc_id",
            {
                "text": generate_texts(
                    "Dr. e.g. No. No end. end ... 3. é. ? [Mr.] so on it is".split(),
                    " \n\t",
                )
            },
        ),
    }


def _gauge_tables(generate_rows, size: int) -> dict[str, list[dict]]:
    start_dates = [
        date(2019, 12, 29),
        date(2020, 2, 27),
        date(2023, 6, 1),
        date(2025, 12, 30),
    ]
    days = [
        start + timedelta(days=offset)
        for start in start_dates
        for offset in (0, 1, 2, 3, 5)
    ]
    levels = [None, 0.0, -250.5, 1300.0, 1300.0, 5800.0, 6000.0, 6000.5, 7200.0]
    history = generate_rows(
        None,
        {
            "location_code": [None, "L1", "L1", "L1", "L2", ""],
            "station_code": [None, "S1", "S2", "S3", "s1"],
            "record_date": [None, *days],
            "water_level_mm": levels,
            "data_production_date": [
                None,
                datetime(2024, 1, 1),
                datetime(2024, 1, 1, 0, 0, 0, 123456),
            ],
            "validation_status_code": [None, 16],
            "validation_status": [
                None,
                "",
                "validated",
                "Donnée brute",
                "DONNÉE VALIDÉE",
                " raw\n",
            ],
            "production_method": [None, "measured", "Mesurée"],
            "quality_code": [12, 16, 20],
            "quality_assessment": [None, "good", "bonne", 'a "b", c'],
            "longitude": [None, -0.132075, 2.5],
            "metric_code": ["HIXnJ"],
        },
    )
    rows_with_outlier = [
        gauge_row(
            date(2021, 3, 1 + n % 28),
            9000.0 if n == 0 else 100.0 + n % 3,
            location_code="L3",
        )
        for n in range(40)
    ]
    singleton_rows = [
        gauge_row(date(2022, 5, 5), None, location_code="L4"),
        gauge_row(None, 5.0, location_code="L5"),
    ]
    date_strings = [str(day) for day in days[::3]] + [
        f"2026-03-0{n}" for n in range(1, 6)
    ]
    feed = generate_rows(
        "feed_seq",
        {
            "code_site": [None, "L1", "L1", "L2"],
            "code_station": [None, "S1", "S1", "S2", "S9"],
            "date_obs_elab": [
                None,
                "",
                "4870",
                "2026-02-30",
                "2026-03-07T25:00:00",
                "2026-03-08\n",
                "1899-12-31",
                "2026-03-06T10:00:00Z",
                *date_strings,
            ],
            "resultat_obs_elab": [
                None,
                "",
                "nan",
                "1e999",
                "1300,5",
                "1d",
                "1300",
                " 1.3e+03 ",
                "5800.0",
                "6000",
                "6000.5",
                "7200.",
                "-.5",
            ],
            "date_prod": [
                None,
                "en attente",
                "2026-01-14",
                "2026-01-14 03:48:04",
                "2026-01-14T03:48:04Z",
            ],
            "code_statut": [None, 12],
            "libelle_statut": [
                None,
                "",
                "Donnée pré-validée",
                "donnée brute",
                " Donnée brute",
            ],
            "libelle_methode": [None, "EXPERTISÉE", "Autre"],
            "libelle_qualification": [None, "Non qualifiée", "good"],
            "grandeur_hydro_elab": [None, "QmnJ", *["HIXnJ"] * 6],
        },
        2 * size,
    )

    def make_response(*dates: str | None) -> str:
        return json.dumps(
            {
                "data": [
                    {"date_obs_elab": day, "resultat_obs_elab": level}
                    for day, level in zip(dates, [1.5, "2", 3])
                ]
            }
        )

    response_bodies = [
        None,
        "{}",
        "[]",
        '{"data": [',
        make_response(),
        make_response("2026-01-02", "2026-01-01"),
        make_response("2026-01-02", None),
        make_response("2026-01-04", "x", "2026-01-03"),
        make_response("2026-06-30", "2026-06-29"),
        make_response("2026-01-05"),
    ]
    pages = generate_rows(
        "page_id",
        {
            "station_code": [f"S{n}" for n in range(25)],
            "cursor_date": [
                date(1900, 1, 1),
                date(2026, 1, 3),
                date(2026, 1, 5),
                date(2026, 7, 1),
            ],
            "page_size": [2],
            "http_status": [None, 503, 200, 200, 200],
            "body": response_bodies,
        },
    )
    stations = [
        {"station_code": code, "priority": priority}
        for code, priority in [("S1", 2), ("S2", 2), ("S3", None), ("S4", 1)]
    ]
    return {
        "gauge_history": history + rows_with_outlier + singleton_rows,
        "gauge_feed": feed,
        "gauge_pages": pages,
        "gauge_stations": stations,
    }


def _loan_tables(generate_rows) -> dict[str, list[dict]]:
    history = generate_rows(
        "row_id",
        {
            "year": [None, 2011, 2013, 2014, 2014],
            "nb_loans": [None, 0, 1, 3, 3, 7, 12, 40, 90000],
            "title": [None, "", "-", "Été", "été", 'a;"b"\r\nc', "Zoo", "🎲"],
            "author": [
                None,
                "",
                "-",
                " - ",
                "Roy, Ana",
                "ROY, ANA ",
                f"Roy, Ana (1972-....){NO_BREAK_SPACE}",
                "Roy (a) (1)",
                "(1)",
            ],
            "publisher": [None, "", "P"],
            "classification": [None, "-", "C"],
            "library": [None, "B1", "B1", "B2"],
            "spine_label": [None, "x", "y"],
            "audience": [None, "A", "E", "BB"],
            "media_subtype": [None, "DVD"],
            "media_type": [None, "films", "imprimes", "FILMS"],
        },
    )
    text_values = [None, "", "-", " - ", "x", "x", "fãete", "ãae", "garðcon"]
    feed = generate_rows(
        "feed_seq",
        {
            "media_type": ["films", "imprimes", "cds"],
            "annee": [
                None,
                "-",
                "s.d.",
                "2015.5",
                "2011",
                "2014",
                "2015",
                " 2015",
                "2016.0",
                "2018",
            ],
            "nbre_de_prets": [None, "", "n/d", "12.5", "3", " 12.0 ", "4000000000"],
            **dict.fromkeys(
                ["titre", "auteur", "editeur", "indice", "bib", "cote"], text_values
            ),
            "cat_1": [None, "-", "A", " E\t", "ABB", "TP BB", "E/A", "e"],
            "cat_2": [None, "", "A", " BB ", "DVD"],
        },
    )

    def make_response(total_count: object, n_records: int) -> str:
        return json.dumps(
            {
                "total_count": total_count,
                "results": [{"annee": "2020", "titre": "é\n", "extra": [1]}]
                * n_records,
            }
        )

    pages = generate_rows(
        "page_id",
        {
            "dataset_id": [f"D{n}" for n in range(10)],
            "media_type": ["films"],
            "list_year": [2020, 2021],
            "page_offset": [0, 0, 50, 100, 200],
            "http_status": [None, 429, 200, 200, 200],
            "body": [
                None,
                "<html>",
                make_response(3, 2)[:-1],
                make_response(None, 1),
                make_response(9, 0),
                make_response(3, 2),
                make_response(3, 2),
                make_response(5, 1),
            ],
        },
    )
    return {"loan_history": history, "loan_feed": feed, "loan_pages": pages}


def _text_pools(generate_texts) -> dict[str, list]:
    fragments = [
        "The",
        "the,",
        "END.",
        "Who?!",
        f"e{ACUTE}",
        "É",
        '"',
        "“a”",
        "it's",
        "🎲",
        REPLACEMENT,
        "\x07",
        "\x00",
        "\\",
        ";",
        "NA",
        "{sigh}",
        *"<>[]{}",
    ]
    context_pools = dict.fromkeys(
        ["editor_id", "name", "topic", "speaker"], [None, "", " padded ", "null", "#1"]
    )
    return context_pools | {
        "signature": [
            None,
            "INFO",
            "INFO",
            "INFO",
            "DIAL",
            "NOTE",
            "MESG",
            "LSCR",
            "info",
            "",
        ],
        "file_name": [None, *["main"] * 8, *[f"addon{n}" for n in range(11)]],
        "form_id": [None, "", "0000001A", "00ff", "0x1", "1A\n"],
        "text_content": generate_texts(
            fragments, ["", " ", " ", "  ", "\n", "\r\n", "\t", "\x85", NO_BREAK_SPACE]
        )
        + [f"{NO_BREAK_SPACE}Hi"],
    }


def _lexicon_pools(generate_texts) -> dict[str, list]:
    words = [
        "chat",
        "chats",
        "chut",
        "hcat",
        "chaat",
        "a",
        "b",
        "ab",
        "aa",
        "-",
        "porte-clé",
        "motValise",
        "lavande",
        "pst",
        "cœur",
    ]
    words += [
        "ÉTÉ",
        "été",
        f"e{ACUTE}te",
        "l'an 2",
        "ps tt",
        "fillette",
        "ette",
        "yeux",
        "🎲a",
        "anticonstitutionnel",
        "arbrsts",
    ]
    fragments = [
        "est",
        "Désigne",
        "se dit",
        "x:",
        "une",
        "l'",
        "de la",
        "plante",
        "Plantes",
        "verte",
        "ÉTÉ",
        "deux",
        "qui",
        "où",
        "m²",
        "a_1",
    ]
    return {
        "word": [None, "", " ", " chat", f"chut{NO_BREAK_SPACE}", *words],
        "gender": [None, "", "m", "m", "f", "f", "n"],
        "base_form": [None, "", " chat\t", "chat", "Chat", "oeil", "été", "a", "m"],
        "phonological_transcription": [None, "", "Sa"],
        "frequency_index": [
            None,
            "",
            "inf",
            "NaN",
            "0,12",
            "0.002",
            "0.12",
            "1.20e-01",
            " 0.2",
            "0.31",
            "0.4",
        ],
        "definitions": generate_texts(
            fragments,
            [" ", " ", " ", " ", NO_BREAK_SPACE, ", ", ". ", "-", " | ", "||"],
        ),
    }
