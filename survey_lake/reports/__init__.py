"""Business reports on the survey data.

By convention, a ``surveys`` argument holds the current surveys with a non-null id, as returned by
``Lake.surveys``. ``deliveries`` is the raw survey table, and ``documents`` holds the nested documents.
An *answer* is a survey with a rating from 0 to 10.

Window functions are used only on data already aggregated to one row per calendar period or to a few
categories. All other order-dependent logic goes through ``operators.ordered``.
"""
