"""The claim-review risk model. It ranks claims for analysts and never approves or rejects them."""
