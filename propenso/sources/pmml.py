"""Read and write a subset of PMML: scaled inputs, additive tree ensembles and a logistic link."""

import math
from collections.abc import Collection, Mapping, Sequence
from xml.etree import ElementTree
from xml.etree.ElementTree import Element, SubElement

from propenso.operators.trees import Ensemble, Node

NAMESPACE = "http://www.dmg.org/PMML-4_4"

# Predicate operators for the (left, right) children, keyed by whether left includes the threshold.
_OPERATORS = {
    False: ("lessThan", "greaterOrEqual"),
    True: ("lessOrEqual", "greaterThan"),
}

# An input column and its linear scaling: (column, scale, shift).
Field = tuple[str, float, float]


class InvalidModelError(ValueError):
    """The file is malformed, has an unsupported model type, or splits on a non-input column."""


def read_model(content: bytes, inputs: Collection[str]) -> Ensemble:
    """Parse and validate a PMML document, with or without an XML namespace."""
    try:
        root = ElementTree.fromstring(content)
    except (ElementTree.ParseError, LookupError, ValueError) as error:
        raise InvalidModelError(f"not well-formed XML: {error}") from error
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]

    fields = {name: (name, 1.0, 0.0) for name in inputs}
    fields |= {
        field.get("name"): _read_field(field) for field in root.iter("DerivedField")
    }
    valid_fields = {name: field for name, field in fields.items() if field[0] in inputs}
    trees = [_read_tree(tree, valid_fields) for tree in root.iter("TreeModel")]
    methods = {group.get("multipleModelMethod") for group in root.iter("Segmentation")}
    _require(trees and methods <= {"sum", "modelChain"}, "not a sum of trees")

    links = {
        model.get("normalizationMethod", "logit")
        for model in root.iter("RegressionModel")
    }
    tables = root.findall(".//RegressionTable[@targetCategory='1']")
    _require(
        len(tables) == 1 and links <= {"logit"}, "no single logistic link for class 1"
    )
    predictors = tables[0].findall("NumericPredictor")
    _require(len(predictors) == 1, "the link does not have exactly one predictor")
    intercept = tables[0].get("intercept")
    coefficient = predictors[0].get("coefficient")
    return Ensemble(trees, _parse_number(intercept), _parse_number(coefficient))


def write_model(ensemble: Ensemble, scaling: Sequence[Field], target: str) -> str:
    """Serialize an ensemble to PMML. `scaling` lists every input with the scaling the trees use."""
    inputs = [name for name, _, _ in scaling]
    root = Element("PMML", xmlns=NAMESPACE, version="4.4")
    SubElement(root, "Header", description=f"Gradient-boosted trees for {target}")
    data_dictionary = SubElement(
        root, "DataDictionary", numberOfFields=str(len(inputs) + 1)
    )
    for name in inputs:
        SubElement(
            data_dictionary,
            "DataField",
            name=name,
            optype="continuous",
            dataType="double",
        )
    label = SubElement(
        data_dictionary,
        "DataField",
        name=target,
        optype="categorical",
        dataType="integer",
    )
    for value in "01":
        SubElement(label, "Value", value=value)
    transformations = SubElement(root, "TransformationDictionary")
    for field in scaling:
        _write_field(transformations, *field)

    model = _model(root, "MiningModel", "classification", inputs, target)
    chain = SubElement(model, "Segmentation", multipleModelMethod="modelChain")
    ensemble_model = _model(_add_segment(chain), "MiningModel", "regression", inputs)
    _add_output_field(
        SubElement(ensemble_model, "Output"), "tree_sum", "double", "predictedValue"
    )
    tree_segments = SubElement(
        ensemble_model, "Segmentation", multipleModelMethod="sum"
    )
    for tree in ensemble.trees:
        _write_tree(
            _model(_add_segment(tree_segments), "TreeModel", "regression", inputs), tree
        )

    link = _model(
        _add_segment(chain), "RegressionModel", "classification", ["tree_sum"], target
    )
    link.set("normalizationMethod", "logit")
    outputs = SubElement(link, "Output")
    for value in "01":
        _add_output_field(outputs, f"probability_{value}", "double", "probability").set(
            "value", value
        )
    _add_output_field(outputs, f"predicted_{target}", "integer", "predictedValue")
    intercept = repr(ensemble.intercept)
    coefficient = repr(ensemble.coefficient)
    regression_table = SubElement(
        link, "RegressionTable", intercept=intercept, targetCategory="1"
    )
    SubElement(
        regression_table, "NumericPredictor", name="tree_sum", coefficient=coefficient
    )
    SubElement(link, "RegressionTable", intercept="0", targetCategory="0")

    ElementTree.indent(root, " ")
    return ElementTree.tostring(root, encoding="UTF-8", xml_declaration=True).decode()


def _require(condition: object, message: str) -> None:
    if not condition:
        raise InvalidModelError(message)


def _parse_number(text: str | None, number_type: type = float):
    try:
        value = number_type(text)
    except (TypeError, ValueError):
        value = math.nan
    _require(
        abs(value) < (2**31 if number_type is int else math.inf),
        f"{text!r} is not a valid number",
    )
    return value


def _read_field(field: Element) -> Field:
    add_xpath = "Apply[@function='+']"
    multiply_xpath = "Apply[@function='+']/Apply[@function='*']"
    operands = list(
        map(
            field.find,
            [
                f"{multiply_xpath}/FieldRef",
                f"{multiply_xpath}/Constant",
                f"{add_xpath}/Constant",
            ],
        )
    )
    num_elements = sum(
        element.tag in ("Apply", "FieldRef", "Constant") for element in field.iter()
    )
    _require(
        None not in operands and num_elements == 5,
        f"{field.get('name')} does not scale one column",
    )
    column, scale, shift = operands
    return column.get("field"), _parse_number(scale.text), _parse_number(shift.text)


def _read_tree(tree: Element, fields: Mapping[str, Field]) -> list[Node]:
    _require(len(tree.findall("Node")) == 1, "a tree does not have exactly one root")
    nodes = [_read_node(node, fields) for node in tree.iter("Node")]
    _require(
        len({node.node_id for node in nodes}) == len(nodes), "a tree repeats a node id"
    )
    return nodes


def _read_node(node: Element, fields: Mapping[str, Field]) -> Node:
    node_id = _parse_number(node.get("id"), int)
    children = node.findall("Node")
    if not children:
        return Node(node_id, _parse_number(node.get("score")))

    predicates = [child.find("SimplePredicate") for child in children]
    _require(
        len(predicates) == 2 and None not in predicates,
        f"node {node_id} is not a simple two-way test",
    )
    operators = tuple(predicate.get("operator") for predicate in predicates)
    split_points = {
        (predicate.get("field"), _parse_number(predicate.get("value")))
        for predicate in predicates
    }
    are_complementary = len(split_points) == 1 and operators in _OPERATORS.values()
    _require(
        are_complementary, f"the children of node {node_id} do not hold opposite tests"
    )
    [(field, threshold)] = split_points
    _require(field in fields, f"{field} is neither an input nor derived from one")

    left_id, right_id = (_parse_number(child.get("id"), int) for child in children)
    missing_left = None
    if "defaultChild" in node.attrib:
        default_id = _parse_number(node.get("defaultChild"), int)
        _require(
            default_id in (left_id, right_id),
            f"node {node_id} defaults to another node's child",
        )
        missing_left = default_id == left_id
    split = (*fields[field], threshold, operators == _OPERATORS[True], missing_left)
    return Node(node_id, None, left_id, right_id, *split)


def _scaled_name(column: str) -> str:
    return f"scaled({column})"


def _write_field(parent: Element, column: str, scale: float, shift: float) -> None:
    name = _scaled_name(column)
    field = SubElement(
        parent, "DerivedField", name=name, optype="continuous", dataType="double"
    )
    add_expr = SubElement(field, "Apply", function="+")
    multiply_expr = SubElement(add_expr, "Apply", function="*")
    SubElement(multiply_expr, "FieldRef", field=column)
    SubElement(multiply_expr, "Constant", dataType="double").text = repr(scale)
    SubElement(add_expr, "Constant", dataType="double").text = repr(shift)


def _write_tree(model: Element, tree: Sequence[Node]) -> None:
    has_default_child = any(node.missing_left is not None for node in tree)
    model.set("splitCharacteristic", "binarySplit")
    model.set(
        "missingValueStrategy",
        "defaultChild" if has_default_child else "nullPrediction",
    )
    elements = {tree[0].node_id: SubElement(model, "Node", id=str(tree[0].node_id))}
    SubElement(elements[tree[0].node_id], "True")
    for node in tree:
        element = elements[node.node_id]
        if node.feature is None:
            element.set("score", repr(node.leaf_value))
            continue
        if node.missing_left is not None:
            element.set(
                "defaultChild",
                str(node.left_id if node.missing_left else node.right_id),
            )
        field = _scaled_name(node.feature)
        value = repr(node.threshold)
        for child_id, operator in zip(
            (node.left_id, node.right_id), _OPERATORS[node.inclusive]
        ):
            child = elements[child_id] = SubElement(element, "Node", id=str(child_id))
            SubElement(
                child, "SimplePredicate", field=field, operator=operator, value=value
            )


def _model(
    parent: Element,
    tag: str,
    function: str,
    inputs: Sequence[str],
    target: str | None = None,
) -> Element:
    model = SubElement(parent, tag, functionName=function)
    schema = SubElement(model, "MiningSchema")
    for name in inputs:
        SubElement(schema, "MiningField", name=name)
    if target:
        SubElement(schema, "MiningField", name=target, usageType="target")
    return model


def _add_segment(parent: Element) -> Element:
    segment = SubElement(parent, "Segment", id=str(len(parent) + 1))
    SubElement(segment, "True")
    return segment


def _add_output_field(
    parent: Element, name: str, data_type: str, feature: str
) -> Element:
    return SubElement(
        parent, "OutputField", name=name, dataType=data_type, feature=feature
    )
