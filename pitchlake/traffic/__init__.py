"""Browser network log processing: entries, responses, response bodies and traffic reports."""
