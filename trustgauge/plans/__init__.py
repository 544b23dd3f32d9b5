"""The quality scorecard: five staging plans and four marts, exposed as DataFrames and catalog views."""
