"""JSON readers of the raw zone: lines, one document per file, and undelimited objects."""

import json
import os

from pyspark.sql import functions as F

from postlake.operators.staging import stage_posts
from postlake.sources.layers import export_csv, read_csv_report, read_json_documents, read_json_lines
from postlake.sources.payloads import read_concatenated_json

# Posts made up for the test, one per platform shape.
POSTS = [
    {"id": "x1", "red_social": "X", "usuario": "@Ana", "timestamp": "2024-01-02T10:00:00",
     "texto": "hola mundo #Data", "likes": 5, "hashtags": ["#Data"]},
    {"id": "r1", "red_social": "Reddit", "usuario": "u/Bo", "timestamp": "2024-01-03 11:00:00",
     "titulo": "Pregunta", "body": "cuerpo con }{ dentro", "upvotes": 9, "num_comentarios": 2},
    {"id": "i1", "red_social": "Instagram", "usuario": "Cy", "timestamp": "2024-01-04T12:00:00Z",
     "caption": "foto\nbonita", "likes": 7, "seguidores": 100, "musica": {"artista": "a", "cancion": "b",
                                                                       "duracion_seg": 30}},
]


def staged_ids(df):
    return sorted(r["post_id"] for r in stage_posts(df).collect())


def test_json_lines(spark, scratch):
    os.makedirs(f"{scratch}/lines")
    with open(f"{scratch}/lines/part.json", "w") as f:
        f.write("\n".join(json.dumps(p, ensure_ascii=False) for p in POSTS))
    assert staged_ids(read_json_lines(spark, f"{scratch}/lines")) == ["i1", "r1", "x1"]


def test_json_documents_in_nested_folders(spark, scratch):
    for i, post in enumerate(POSTS):
        folder = f"{scratch}/docs/2024/01/0{i}"
        os.makedirs(folder)
        with open(f"{folder}/post.json", "w") as f:
            json.dump(post, f, indent=2, ensure_ascii=False)
    df = read_json_documents(spark, f"{scratch}/docs")
    assert staged_ids(df) == ["i1", "r1", "x1"]
    assert df.where(F.col("id") == "i1").first()["musica"]["duracion_seg"] == 30


def test_undelimited_objects(spark, scratch):
    os.makedirs(f"{scratch}/raw/2024/01")
    with open(f"{scratch}/raw/2024/01/minute", "w") as f:
        f.write("".join(json.dumps(p, ensure_ascii=False) for p in POSTS) + '{"id": "cut')
    df = read_concatenated_json(spark, f"{scratch}/raw")
    assert sorted(r["object_index"] for r in df.collect()) == [0, 1, 2]
    assert staged_ids(df) == ["i1", "r1", "x1"]
    assert df.where(F.col("id") == "r1").first()["body"] == "cuerpo con }{ dentro"


def test_csv_gives_back_what_was_written(spark, scratch):
    texts = ["", None, "  outer ", 'a "b", c', "two\nlines\r\n", "back\\slash", '"', ","]
    report = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    export_csv(report, scratch + "/report")
    assert [r.text for r in read_csv_report(spark, scratch + "/report", report.schema).collect()] == texts
