SELECT * FROM ${tallyweir.plans.loans/clean_records}
