"""Test feature engineering edge cases and guard the feature model against data leakage."""

import pytest
from pyspark.sql.functions import length, lit

from claimsift.operators import encoding, payers
from claimsift.operators.feature_matrix import NON_FEATURE_COLUMNS, FeatureModel
from claimsift.operators.row_features import with_gap_flags, with_row_features
from claimsift.plans import features
from claimsift.schema import HISTORY_SCHEMA, SchemaError
from claimsift.settings import ColumnRoles
from claimsift.sources import scratch
from tests.support.compare import assert_same_rows, read_parquet, index_rows_by_key
from tests.support.rows import EMPTY_CLAIM, claim, create_df_from_columns, create_df


def test_row_features_handle_nulls_and_boundary_values(spark):
    claims = [
        claim("network only", is_in_network=0),
        claim("nothing expected", expected_payment=0.0),
        claim("empty", **EMPTY_CLAIM),
        *(
            claim(f"day {days}", days_to_submit=days)
            for days in (30, 31, 45, 46, 60, 61)
        ),
    ]
    rows = index_rows_by_key(
        with_row_features(create_df(spark, claims, HISTORY_SCHEMA)), "claim_id"
    )

    assert (rows["network only"].cf_total, rows["network only"].is_admin_clean) == (
        0,
        0,
    )
    assert rows["nothing expected"].b_e_ratio == pytest.approx(1e7)
    null_row = rows["empty"]
    assert (null_row.oon, null_row.cf_total, null_row.days_log, null_row.auth_oon) == (
        None,
    ) * 4
    assert (null_row.auth_gap, null_row.cf_any, null_row.late_30, null_row.hi_cost) == (
        0,
    ) * 4
    boundary_rows = [rows[f"day {days}"] for days in (30, 31, 45, 46, 60, 61)]
    assert [row.late_30 + row.late_45 + row.late_60 for row in boundary_rows] == [
        0,
        1,
        1,
        2,
        2,
        3,
    ]


def test_label_and_target_encodings_match_hand_computed_values(spark):
    train_df = create_df_from_columns(
        spark, kind=["a", "a", "a", "b", "B"], is_denied=[1, 0, 1, 0, 0]
    )
    encoder = encoding.CategoryEncoder.fit(
        encoding.count_by_category(train_df, ["kind"]), ["kind"]
    )
    values = ["a", "b", "B", "unseen", None]
    rows = index_rows_by_key(
        encoder.transform(create_df_from_columns(spark, kind=values)), "kind"
    )

    assert [rows[value].kind_code for value in values] == [1, 2, 0, 0, 0]
    assert [rows[v].te_kind for v in values] == pytest.approx(
        [6 / 13, 4 / 11, 4 / 11, 0.4, 0.4]
    )


def test_unseen_flag_value_makes_all_importances_null(spark):
    train_df = create_df(spark, [claim("a"), claim("b", is_denied=1)], HISTORY_SCHEMA)
    claims_df = create_df(
        spark, [claim("seen"), claim("unseen", is_in_network=0)], HISTORY_SCHEMA
    )
    denial_rates = payers.cell_rates(payers.count_denials_by_gap(train_df))
    rows = index_rows_by_key(
        payers.with_importances(with_gap_flags(claims_df), denial_rates), "claim_id"
    )

    assert {rows["seen"][name] for name in payers.IMPORTANCE_COLUMNS} == {0.5}
    assert {rows["unseen"][name] for name in payers.IMPORTANCE_COLUMNS} == {None}


def test_model_has_73_unique_features_and_no_label_columns(experiment):
    feature_names = experiment.features.names
    assert len(feature_names) == len(set(feature_names)) == 73
    assert not set(feature_names) & set(NON_FEATURE_COLUMNS)


def test_shuffle_join_fallback_matches_broadcast_join(tables, experiment, monkeypatch):
    expected_df = experiment.features.transform(tables.current(), batch_profile=True)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    shuffle_join_df = FeatureModel.fit(tables.train()).transform(
        tables.current(), batch_profile=True
    )
    assert_same_rows(shuffle_join_df, expected_df)


def test_extra_columns_follow_configured_roles(spark):
    claims_df = create_df(spark, [claim("a"), claim("bb", is_denied=1)], HISTORY_SCHEMA)
    train_df = claims_df.withColumns(
        {"age": lit(40), "ward": length("claim_id"), "note": lit("")}
    )
    with pytest.raises(SchemaError, match="note"):
        FeatureModel.fit(train_df)

    categorical_cols = ("payer_id", "payer_type", "visit_type", "ward")
    model = FeatureModel.fit(
        train_df, ColumnRoles(categorical_cols, excluded=("note", "service_month"))
    )
    without_age = index_rows_by_key(model.transform(train_df.drop("age")), "claim_id")[
        "bb"
    ]
    assert (without_age.age, without_age.ward_code) == (0, 1)
    assert without_age.te_ward == pytest.approx(6 / 11)
    without_ward = index_rows_by_key(
        model.transform(train_df.drop("ward")), "claim_id"
    )["bb"]
    assert (without_ward.age, without_ward.ward_code, without_ward.te_ward) == (
        40,
        0,
        0.5,
    )


def test_unknown_payers_are_kept_unless_explicitly_filtered(spark, experiment):
    claims = [
        claim("known"),
        claim("new", payer_id="NEW"),
        claim("none", payer_id=None),
    ]
    batch_df = create_df(spark, claims, HISTORY_SCHEMA)
    assert experiment.features.transform(batch_df).count() == 3
    assert list(
        index_rows_by_key(experiment.features.of_known_payers(batch_df), "claim_id")
    ) == ["known"]


def test_encodings_are_saved_for_later_batches(spark, small_dir, tmp_path):
    label_codes_df = features.fit_label_codes(spark, small_dir, str(tmp_path))
    target_encoding_df = features.fit_target_encoding(spark, small_dir, str(tmp_path))
    assert len(read_parquet(tmp_path / "label_codes")) == label_codes_df.count() > 0
    assert (
        len(read_parquet(tmp_path / "target_encoding"))
        == target_encoding_df.count()
        > 0
    )
