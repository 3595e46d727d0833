"""Jobs that register observations must leave the caller's session usable for later model fits."""

from tessera.plans import passengers, payments


def test_observed_fold_then_model_fit(spark, data_dir):
    row = payments.payment_amount_fold(spark, data_dir).first()
    assert payments.payment_amount_fold.observation.get["rows"] == row["rows"]
    assert passengers.passenger_svm(spark, data_dir).count() >= 0
