"""Exceptions raised when job inputs fail validation."""


class InputError(ValueError):
    """The input data violates an assumption of the job."""


class MissingColumnError(InputError):
    """A file header is missing a column declared in the schema."""


class UnknownClientError(InputError):
    """A client in the training or scoring data is not a known cardholder."""


class SettingsMismatchError(InputError):
    """The current settings differ from those the stored table was created with."""


class EmptyArmError(InputError):
    """The campaign's treatment or control arm has no training rows."""
