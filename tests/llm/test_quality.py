import random

import numpy as np

from tessera.llm.quality import GradeModel, grade_texts


def text(grade, rng):
    """The higher the grade, the fewer words are shouted or marked with signs."""
    words = []
    for _ in range(rng.randrange(20, 80)):
        word = "".join(rng.choice("abdeimnorst") for _ in range(rng.randrange(2, 8)))
        words.append(rng.choice([word.upper() + "!!", word + "%%"]) if rng.random() < 0.6 - 0.2 * grade else word)
    return " ".join(words)


def test_grades_are_ordered_on_new_texts(spark):
    rng = random.Random(2)
    grades = np.array([i % 4 for i in range(600)])
    model = GradeModel.fit([text(g, rng) for g in grades], grades)
    assert (np.diff(model.cuts) > 0).all()
    new = [(i, i % 4, text(i % 4, rng)) for i in range(200)]
    odd = [(900, -1, None), (901, -1, ""), (902, -1, text(3, rng) * 500)]
    docs = spark.createDataFrame([(*r, 0.0) for r in new + odd], "doc_id long, grade int, text string, reach double")
    got = grade_texts(docs, model).collect()
    assert all(0 <= r.expected_grade <= 3 and r.reach == sorted(r.reach, reverse=True) for r in got)
    means = [np.mean([r.expected_grade for r in got if r.grade == g]) for g in range(4)]
    assert means == sorted(means) and means[3] - means[0] > 1.5
    assert np.mean([abs(r.expected_grade - r.grade) for r in got if r.grade >= 0]) < 0.6
    assert grade_texts(docs.limit(0), model).count() == 0
