"""DataFrame-in, DataFrame-out operators of the payment-funnel engine."""
