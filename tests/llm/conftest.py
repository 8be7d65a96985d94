import io
import re

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer


class _StrictPickler(cloudpickle.Pickler):
    def reducer_override(self, obj):
        module = getattr(obj, "__module__", None) or ""
        assert not re.match(
            r"tableferry\.(?!llm)", module
        ), f"Executors would have to import {module}."
        return super().reducer_override(obj)


@pytest.fixture(autouse=True)
def tasks_need_no_installation(monkeypatch):
    """Fail if a serialized task references a tableferry module outside ``tableferry.llm``.

    Only that subpackage is shipped with tasks. Local workers could import the rest, but cluster executors cannot.
    """
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, obj):
        _StrictPickler(io.BytesIO()).dump(obj)
        return original_dumps(serializer, obj)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
