{{counter_deltas}}
