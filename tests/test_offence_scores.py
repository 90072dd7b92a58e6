"""Compare predicted offences with brute-force scoring of the saved model."""

from __future__ import annotations

import random

from beatledger.models import offence_scores
from beatledger.models.predictions import offence_from_mo_codes
from tests.comparing import assert_same_rows
from tests.made_up import write_tables


def test_scores_rare_offences_and_codes_with_small_candidate_join(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(offence_scores, "LEADING_OFFENCES", 5)
    monkeypatch.setattr(offence_scores, "COMMON_CODES", 12)
    join_inputs = []
    original_tokens = offence_scores._tokens
    monkeypatch.setattr(
        offence_scores,
        "_tokens",
        lambda sets_df: join_inputs.append(sets_df) or original_tokens(sets_df),
    )
    rng = random.Random(2)

    def sample_codes(start: int, stop: int) -> str:
        return " ".join(map(str, rng.sample(range(start, stop), rng.randint(1, 4))))

    train_rows = [
        (f"USUAL {i}", sample_codes(5 * i, 5 * i + 20))
        for i in range(3)
        for _ in range(2_000)
    ]
    train_rows += [
        (f"RARE {i}", f"{sample_codes(0, 30)} own{i} shared") for i in range(8)
    ]
    train_rows += [("A TWIN", "twin"), ("Z TWIN", "twin")]
    queries = [
        *(mocodes for _, mocodes in train_rows[::20] + train_rows[-10:]),
        *(sample_codes(0, 30) for _ in range(60)),
    ]
    queries += ["shared", "own7", "own7 new"]
    data_dir = write_tables(
        tmp_path,
        incidents_2010s=[
            {"crm_cd_desc": offence, "mocodes": mocodes}
            for offence, mocodes in train_rows
        ],
        incidents_2020s=[{"mocodes": mocodes} for mocodes in [*queries, "new"]],
    )
    result_df = offence_from_mo_codes(spark, data_dir, tmp_path).select(
        "mocodes", "predicted_offence"
    )
    offence_names = {
        row.offence_no: row.offence
        for row in spark.read.parquet(f"{tmp_path}/offence_model/offences").collect()
    }
    weights = spark.read.parquet(f"{tmp_path}/offence_model/weights").collect()

    def predict_offence(tokens: list[str]) -> str:
        scores = {}
        for row in (row for row in weights if row.token in tokens):
            scores[row.offence_no] = (
                scores.get(row.offence_no, row.prior + len(tokens) * row.per_token)
                + row.bonus
            )
        return offence_names[max(sorted(scores), key=scores.get)]

    assert_same_rows(
        result_df,
        [
            *((mocodes, predict_offence(mocodes.split())) for mocodes in queries),
            ("new", "USUAL 0"),
        ],
    )
    assert 0 < join_inputs[-1].count() < len(queries) / 5
